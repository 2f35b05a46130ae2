"""Command-line interface for the numbered reports, table maintenance jobs and named queries."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from logsluice.jobs.backfill import backfill_daily_reports
from logsluice.jobs.ingest import LogWarehouse
from logsluice.jobs.repair import RawLog
from logsluice.jobs.report import run_report
from logsluice.jobs.restatement import DailyReports
from logsluice.jobs.retention import TieredLog
from logsluice.jobs.totals import LevelTotals
from logsluice.plans.catalog import named_queries
from logsluice.session import build_session
from logsluice.settings import SettingError, Settings
from logsluice.sources.tables import SchemaError, validate_schema
from logsluice.streaming import (
    alerts,
    bursts,
    closed_intervals,
    escalations,
    ingest,
    registry,
    reports,
)
from logsluice.streaming.job import read_line_stream

STREAM_JOBS = {
    "level-distribution": reports.LevelDistribution,
    "error-intervals": reports.ErrorIntervals,
    "level-token-counts": reports.LevelTokenCounts,
    "max-payload-length": reports.MaxPayloadLength,
    "closed-intervals": closed_intervals.ClosedErrorIntervals,
    "ingest": ingest.IngestJob,
    "alerts": alerts.ErrorAlerts,
    "bursts": bursts.ErrorBursts,
    "escalations": escalations.WarningEscalations,
    "registry": registry.InstanceRegistry,
}

_SETTING_HELP = {
    "pattern": "Java regular expression to look for in a line's last word",
    "interval_minutes": "width of the intervals",
    "start": "start of the time range and of the intervals",
    "end": "end of the time range",
    "num_files": "most files per report",
}
_INPUT_PROBLEMS = ("PATH_NOT_FOUND", "USER_RAISED_EXCEPTION")
_LINES_HELP = "a Parquet table of raw lines"
_READS_HELP = "a Parquet table of second reads"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 for missing or invalid input, 2 if it is rejected."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("logsluice").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (SettingError, SchemaError) as error:
        print(f"refused: {error}", file=sys.stderr)
        return 2
    except FileExistsError as error:
        print(f"refused: {error} exists already", file=sys.stderr)
        return 2
    except PySparkException as error:
        if error.getCondition() not in _INPUT_PROBLEMS:
            raise
        print(f"failed: {error}", file=sys.stderr)
        return 1
    return 0


def _report(arguments: Namespace) -> None:
    """write one numbered report over log files"""
    # The input is not streaming sink output, and checking for sink metadata under a glob logs a stack trace.
    spark = build_session(
        config={"spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"}
    )
    run_report(
        spark,
        arguments.input,
        arguments.output,
        arguments.mode,
        _settings(arguments),
        strict=arguments.strict,
    )


def _backfill(arguments: Namespace) -> None:
    """write the daily reports that are still missing"""
    run = backfill_daily_reports(
        _table(arguments.lines), arguments.folder, _settings(arguments)
    )
    print(f"wrote {len(run.written)} reports")


def _ingest(arguments: Namespace) -> None:
    """load new lines into the typed log table"""
    LogWarehouse(build_session(), arguments.folder).ingest(_table(arguments.lines))


def _totals(arguments: Namespace) -> None:
    """merge new and grown collection days into the stored level totals"""
    totals = LevelTotals(build_session(), arguments.folder, _settings(arguments))
    print(
        f"merged {len(totals.merge(_table(arguments.lines), arguments.complete_before))} days"
    )


def _repair(arguments: Namespace) -> None:
    """merge second reads into the stored raw log, creating it from the lines if need be"""
    raw_log = RawLog(build_session(), arguments.folder)
    raw_log.create(_table(arguments.lines))
    raw_log.merge(_table(arguments.refetched, "refetched_lines"))


def _restate(arguments: Namespace) -> None:
    """merge second reads and correct the daily reports, publishing them from the lines first if need be"""
    daily_reports = DailyReports(
        build_session(), arguments.folder, _settings(arguments)
    )
    daily_reports.publish(_table(arguments.lines))
    daily_reports.restate(_table(arguments.refetched, "refetched_lines"))
    print(f"{daily_reports.corrections.read().count()} corrections on record")


def _expire(arguments: Namespace) -> None:
    """store new lines and replace old days by their summaries"""
    tiered_log = TieredLog(build_session(), arguments.folder, arguments.pattern)
    tiered_log.store(_table(arguments.lines))
    print(
        f"expired {len(tiered_log.expire(arguments.run_date, arguments.keep_days))} days"
    )


def _stream(arguments: Namespace) -> None:
    """start or resume a streaming job"""
    spark = build_session()
    job = STREAM_JOBS[arguments.job](spark, arguments.folder, _settings(arguments))
    job.start(
        read_line_stream(spark, arguments.inbox), arguments.every
    ).awaitTermination()
    job.result().show(truncate=60)


def _query(arguments: Namespace) -> None:
    """run a named query"""
    result = named_queries()[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _list(_: Namespace) -> None:
    """list the named queries"""
    for name, query in named_queries().items():
        print(f"{name:34}{query.__doc__}")


def _table(path: str, table_name: str = "log_lines") -> DataFrame:
    return validate_schema(build_session().read.parquet(path), table_name)


def _settings(arguments: Namespace) -> Settings:
    return Settings(**{name: getattr(arguments, name) for name in _SETTING_HELP})


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="logsluice", description="Analytics over application logs."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        run: Callable[[Namespace], None],
        *,
        settings: bool = False,
        **paths: str,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(run=run)
        for arg_name, help_text in paths.items():
            subparser.add_argument(arg_name, help=help_text)
        for setting, default in asdict(Settings()).items() if settings else ():
            flag = f"--{setting.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(default), default=default, help=_SETTING_HELP[setting]
            )
        return subparser

    report = add_command(
        "report",
        _report,
        settings=True,
        input="a log file, folder or glob",
        output="a new folder",
    )
    report.add_argument(
        "mode",
        type=int,
        help="1 hits per level, 2 errors per interval, 3 level words, 4 lengths",
    )
    report.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )

    add_command(
        "backfill",
        _backfill,
        settings=True,
        lines=_LINES_HELP,
        folder="where the reports are kept",
    )
    add_command(
        "ingest",
        _ingest,
        lines=_LINES_HELP,
        folder="where the log table and its quarantine are kept",
    )
    add_command(
        "repair",
        _repair,
        lines=_LINES_HELP,
        refetched=_READS_HELP,
        folder="the raw log",
    )
    add_command(
        "restate",
        _restate,
        settings=True,
        lines=_LINES_HELP,
        refetched=_READS_HELP,
        folder="log and reports",
    )

    totals = add_command(
        "totals",
        _totals,
        settings=True,
        lines=_LINES_HELP,
        folder="where the totals are kept",
    )
    totals.add_argument(
        "--complete-before",
        type=date.fromisoformat,
        default=date.min,
        help="never read days before this one again",
    )

    expire = add_command(
        "expire",
        _expire,
        lines=_LINES_HELP,
        folder="where the lines and summaries are kept",
    )
    expire.add_argument(
        "--pattern", default=Settings().pattern, help=_SETTING_HELP["pattern"]
    )
    expire.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="the day to count back from",
    )
    expire.add_argument(
        "--keep-days", type=int, default=100, help="how long raw lines are kept"
    )

    stream = add_command("stream", _stream, settings=True)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox", help="the folder in which Parquet files of raw lines arrive"
    )
    stream.add_argument("folder", help="where the job keeps its tables and checkpoint")
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data_dir", help="the folder that holds the tables")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing some",
    )

    add_command("list", _list)
    return parser
