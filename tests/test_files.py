"""Test reading log files, and writing and reading report directories."""

import bz2
import gzip
import random
import re
from collections import Counter, defaultdict

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from logsluice import STANDARD
from logsluice.jobs.report import run_report
from logsluice.operators.ordering import sort_report
from logsluice.plans import lines, reports, summaries
from logsluice.sinks.report_files import read_report, read_report_layout, write_report
from logsluice.sources.text_logs import read_logs, write_logs
from logsluice.sources.uploads import read_uploads
from tests.support import (
    NOON,
    assert_rows_equal,
    fields,
    read_file_lines,
    make_table_df,
    find_java_matches,
    reference_entries,
    read_table,
    snapshot_file_mtimes,
    make_df,
    utf16_length,
)

SCHEMA = "key STRING, n BIGINT"
EDGE_CASE_KEYS = [
    "",
    " ",
    " a ",
    ",",
    "\t",
    '"',
    '""',
    'a"b',
    "\\",
    '\\"',
    '",\\',
    "#",
    "\x00",
    "\ufeffa",
    "\u2028",
    "null",
]


def reference_lines(file_name, content):
    if file_name.startswith(("_", ".")) or not content:
        return []
    for suffix, codec in ((".gz", gzip), (".bz2", bz2)):
        content = codec.decompress(content) if file_name.endswith(suffix) else content
    texts = re.split("\r\n|\r|\n", content.decode("utf-8-sig", "replace"))
    return texts if texts[-1] else texts[:-1]


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_upload_lines_match_reference_decoder(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = [
        (upload.upload_id, text)
        for upload in read_table(data_dir, "log_uploads")
        for text in reference_lines(upload.file_name, upload.file_bytes)
    ]
    assert_rows_equal(lines.read_logs(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_aggregates_level_totals_per_upload(spark, request, data):
    data_dir = request.getfixturevalue(data)
    groups = defaultdict(list)
    for upload in read_table(data_dir, "log_uploads"):
        for parsed in map(fields, reference_lines(upload.file_name, upload.file_bytes)):
            if parsed.is_entry:
                groups[upload.upload_id, parsed.level].append(parsed)
    expected = []
    for key, entries in groups.items():
        hits = [parsed for parsed in entries if find_java_matches(parsed.payload)]
        n_in_range = sum(
            STANDARD.start_ms < parsed.tod_ms < STANDARD.end_ms for parsed in hits
        )
        max_len = max((utf16_length(parsed.payload) for parsed in hits), default=None)
        expected.append((*key, len(entries), len(hits), n_in_range, max_len))
    assert_rows_equal(summaries.upload_level_totals(spark, data_dir), expected)


def test_invalid_utf8_replacement_matches_reference_decoder(spark, tmp_path):
    # Synthetic corruption: a random mix that includes UTF-8 lead, continuation and invalid bytes.
    content = bytes(
        random.Random(0).choices(
            b"a \n\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff", k=20_000
        )
    )
    (tmp_path / "a.log").write_bytes(content)
    assert_rows_equal(
        read_logs(spark, str(tmp_path)).select("line"),
        [(text,) for text in reference_lines("a.log", content)],
    )


@pytest.mark.parametrize(("name", "codec"), [("a.log.gz", gzip), ("a.log.bz2", bz2)])
def test_truncated_archive_fails_job(spark, tmp_path, name, codec):
    # Simulate corruption by truncating the archive to half its length.
    archive = codec.compress("\n".join(map(str, range(1000))).encode())
    uploads_df = make_table_df(
        spark, [(1, name, NOON, archive[: len(archive) // 2])], "log_uploads"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="EOF"):
        read_uploads(uploads_df, str(tmp_path / "my uploads")).collect()


# Synthetic corruption cases for a bzip2 archive.
BZIP2_CORRUPTIONS = {
    "block header": lambda archive: archive[:5] + b"\0\0" + archive[7:],
    "cut to eight bytes": lambda archive: archive[:8],
    "no archive": lambda _: b"12:00:00.000 [main] INFO - plain text\n",
    "header of the second stream": lambda archive: archive + b"XX" + archive[2:],
}


@pytest.mark.parametrize("damage", BZIP2_CORRUPTIONS)
def test_corrupt_bzip2_file_fails_without_writing_report(spark, tmp_path, damage):
    (tmp_path / "a.log.bz2").write_bytes(
        BZIP2_CORRUPTIONS[damage](
            bz2.compress(b"12:00:00.000 [main] INFO - x\n" * 1000)
        )
    )
    with pytest.raises(PySparkException, match="cannot read the archive .*a.log.bz2"):
        run_report(spark, str(tmp_path / "a.log.bz2"), str(tmp_path / "report"), 3)
    assert not (tmp_path / "report").exists()


def test_reads_multistream_bzip2_file_completely(spark, tmp_path):
    (tmp_path / "100% sound.bz2").write_bytes(
        bz2.compress(b"first\n" * 400_000) + bz2.compress(b"second\n")
    )
    assert_rows_equal(
        read_logs(spark, str(tmp_path)).groupBy("line").count(),
        [("first", 400_000), ("second", 1)],
    )


def test_read_logs_accepts_file_directory_or_glob(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    for file_name in ("a.log", "b.txt", "_c.log", ".d.log", "deep/e.log"):
        (tmp_path / file_name).write_text(file_name)

    def read_sorted_lines(path):
        return sorted(
            row.line for row in read_logs(spark, str(tmp_path / path)).collect()
        )

    assert read_sorted_lines("a.log") == ["a.log"]
    assert read_sorted_lines("") == ["a.log", "b.txt", "deep/e.log"]
    assert read_sorted_lines("*.log") == ["a.log"]


def test_text_logs_round_trip(spark, tmp_path):
    rows = [(text,) for text in ["\ufefffirst", *EDGE_CASE_KEYS]]
    write_logs(make_df(spark, rows, "line STRING"), str(tmp_path / "logs"))
    assert_rows_equal(read_logs(spark, str(tmp_path / "logs")).select("line"), rows)


@pytest.mark.parametrize("separator", [",", "\t"])
@pytest.mark.parametrize("num_files", [1, 40])
def test_edge_case_keys_round_trip(spark, tmp_path, separator, num_files):
    rows = [(key, 2**40) for key in EDGE_CASE_KEYS]
    path = str(tmp_path / "report")
    write_report(make_df(spark, rows, SCHEMA), path, separator, num_files=num_files)
    assert_rows_equal(read_report(spark, path, SCHEMA, separator), rows)


def test_rejects_existing_directory_without_modifying_it(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    mtimes_before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        write_report(make_df(spark, [("a", 1)], SCHEMA), str(tmp_path))
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_row_numbers_match_file_order_across_input_splits(spark, tmp_path, configure):
    report_dir = tmp_path / "report"
    write_report(
        make_df(spark, [(f"key{n}", n) for n in range(2000)], SCHEMA),
        str(report_dir),
        num_files=4,
    )
    configure("spark.sql.files.maxPartitionBytes", "1500")
    lines_by_file = read_file_lines(report_dir)
    expected = [
        (text.split(",")[0], int(text.split(",")[1]), shard, row_number)
        for shard, texts in enumerate(lines_by_file)
        for row_number, text in enumerate(texts, 1)
    ]
    assert (report_dir / "_SUCCESS").exists() and len(lines_by_file) == 4
    assert_rows_equal(read_report_layout(spark, str(report_dir), SCHEMA), expected)


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_sharded_report_is_complete_balanced_and_sorted(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = reports.write_report_sharded(spark, data_dir).collect()
    counts = Counter(
        parsed.payload
        for _, parsed in reference_entries(data_dir)
        if find_java_matches(parsed.payload)
    )
    assert sorted((row.payload, row.n) for row in rows) == sorted(counts.items())

    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.payload.encode()):
        shards[row.shard].append(row.row_in_shard)
    assert set(shards) == set(range(8))
    assert all(
        row_numbers == list(range(1, len(row_numbers) + 1))
        for row_numbers in shards.values()
    )
    assert max(map(len, shards.values())) <= len(rows) / 4


def test_sorts_keys_in_utf8_byte_order(spark):
    report_df = make_df(
        spark, [(key, 1) for key in ["\U0001f600", "b", "\ufffd", "aa", "Z"]], SCHEMA
    )
    assert [row.key for row in sort_report(report_df, "key").collect()] == [
        "Z",
        "aa",
        "b",
        "\ufffd",
        "\U0001f600",
    ]
    sorted_by_length = sort_report(report_df, "key", "length_key").collect()
    assert [row.key for row in sorted_by_length] == [
        "Z",
        "b",
        "aa",
        "\ufffd",
        "\U0001f600",
    ]
