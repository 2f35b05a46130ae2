"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results go there and not to executor disks, so that losing an executor loses none.
"""

from __future__ import annotations

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from logsluice.sources.filesystem import Folder, ManagedFolder

logger = logging.getLogger(__name__)

_scoped_tables: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_tables", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder. It must be configured, except in local mode, which falls back to a temporary folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="logsluice-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder and log it so users can find the output."""
    path = f"{shared_root(spark)}/logsluice/{purpose}-{uuid4().hex}"
    logger.info("writing %s to %s", purpose, path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, for reuse without recomputation.

    The result has accurate size statistics, so joins broadcast it when it is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffle it otherwise. The table is deleted when the
    enclosing ``scratch_scope`` exits or, if there is none, when the application ends.
    """
    spark = rows.sparkSession
    table = ManagedFolder(Folder(spark, f"{shared_root(spark)}/logsluice"), "table")
    rows.write.parquet(table.path)
    if (scope_tables := _scoped_tables.get()) is not None:
        scope_tables.append(table)
    else:
        table.remove_when_spark_ends()
    return spark.read.schema(rows.schema).parquet(table.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialized within this scope on exit. They must not be read afterwards."""
    tables: list[ManagedFolder] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitions and the row order within them."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()
