"""Skew-aware joins between rows and per-group data, for cases where one group may hold a large share of all rows.

Spark can split a skewed join automatically only when no adjacent aggregation shares its partitioning,
and in these joins one usually does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from logsluice.sources.tables import literal_table

_MAX_SALTS = 256
_MAX_BROADCAST_GROUPS = 1_000
_NUM_HASH_BUCKETS = 65_536
_MAX_HOT_BUCKETS = 4_096


class HotKeyDetector:
    """Detects hot keys in a single pass: values of ``keys`` with more than one task's share of the rows in ``df``.

    Rows are counted per hash bucket of their key, so the number of counts is bounded regardless of key cardinality.
    A hot bucket gets one salt per task's share of rows it holds. At most one bucket in sixteen can be hot, which
    bounds the broadcast of the hot bucket list and limits replication of the other side to about an eighth of it.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._keys = list(keys)
        self._cell = salt(_NUM_HASH_BUCKETS, *keys)
        counts = dict(df.groupBy(self._cell).count().collect())
        n_tasks = min(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            _MAX_HOT_BUCKETS,
        )
        rows_per_task = math.ceil(sum(counts.values()) / n_tasks)
        self._salts = {
            bucket: math.ceil(n / rows_per_task)
            for bucket, n in counts.items()
            if n > rows_per_task
        }

    def join(
        self, df: DataFrame, lookup_df: DataFrame, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join on the keys, salting hot keys by ``spread_by`` to distribute them across tasks.

        The result matches an unsalted join for any input, not only the DataFrame used for detection.
        """
        if not self._salts:
            return df.join(lookup_df, self._keys, how)
        # Equal values of different types hash differently, so their salts would not match.
        if df.select(self._keys).dtypes != lookup_df.select(self._keys).dtypes:
            raise TypeError(
                f"both sides must have the same types for {', '.join(self._keys)}"
            )
        bucket_records = (
            {"_cell": bucket, "_salts": n_salts}
            for bucket, n_salts in self._salts.items()
        )
        hot_buckets = broadcast(
            literal_table(df.sparkSession, bucket_records, "_cell INT, _salts INT")
        )
        n_salts = coalesce("_salts", lit(1))

        def add_salt(side_df: DataFrame, salt_expr: Column) -> DataFrame:
            with_salt_counts = side_df.withColumn("_cell", self._cell).join(
                hot_buckets, "_cell", "left"
            )
            return with_salt_counts.select(*side_df.columns, salt_expr.alias("_salt"))

        row_salt = pmod(xxhash64(spread_by), n_salts).cast("int")
        all_salts = explode(sequence(lit(0), n_salts - 1))
        return (
            add_salt(df, row_salt)
            .join(add_salt(lookup_df, all_salts), [*self._keys, "_salt"], how)
            .drop("_salt")
        )


def salt_count(df: DataFrame) -> int:
    """Return the number of salts for a hot key. The value can change, so call this only once per operation."""
    return min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SALTS
    )


def salt(count: int, *columns: str) -> Column:
    """Hash ``columns`` to a salt in ``[0, count)``. It is deterministic, so a retried task gets the same value."""
    return pmod(xxhash64(*columns), lit(count)).cast("int")


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, like a window function, without requiring a group to fit in one task.

    Rows are salted by ``spread_by``, and each group's aggregates are replicated only to the salts present in it.
    ``df`` is read twice.
    """
    salted = df.withColumn("_salt", salt(salt_count(df), *spread_by))
    group_stats = salted.groupBy(key).agg(
        *aggregates, collect_set("_salt").alias("_salt")
    )
    return salted.join(
        group_stats.withColumn("_salt", explode("_salt")), [key, "_salt"]
    ).drop("_salt")


def broadcast_join_largest_groups(
    df: DataFrame, lookup_df: DataFrame, key: str, size: str
) -> DataFrame:
    """Left join ``lookup_df`` (one row per group), restricted to the 1,000 largest groups by ``size``.

    The limit keeps the broadcast safe for any number of groups. Use it for values that are only an optimization,
    such as a threshold for pruning rows before ranking: all rows of smaller groups are retained, with nulls.
    """
    largest_groups = lookup_df.orderBy(desc(size), key).limit(_MAX_BROADCAST_GROUPS)
    return df.join(broadcast(largest_groups), key, "left")


def skew_aware_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, size: str, spread_by: Sequence[str]
) -> DataFrame:
    """Left join all of ``lookup_df``, a materialized table with one row per string ``key`` and a ``size`` column.

    The largest groups are matched by a bounded broadcast join. In the join for the remaining groups, the rows
    already matched use synthetic join keys hashed from ``spread_by``, so they do not skew a single partition.
    """
    values = struct(*lookup_df.drop(key).columns)
    with_hot = broadcast_join_largest_groups(
        df, lookup_df.select(key, values.alias("_hot")), key, f"_hot.{size}"
    )
    join_key = when(isnull("_hot"), col(key)).otherwise(
        xxhash64(*spread_by).cast("string")
    )
    joined = with_hot.withColumn("_key", join_key).join(
        lookup_df.select(key, values).toDF("_key", "_cold"), "_key", "left"
    )
    return joined.withColumn("_fact", coalesce("_hot", "_cold")).select(
        *df.columns, "_fact.*"
    )
