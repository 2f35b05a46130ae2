"""Tests for settings, field parsing, validation, pattern matching and interval labels."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit, regexp_extract_all

from logsluice import DEFAULT_PATTERN, STANDARD, SettingError, Settings
from logsluice.functions import clock, patterns
from logsluice.operators import filters, parsing
from tests import golden
from tests.support import (
    HIT,
    assert_rows_equal,
    entry,
    fields,
    make_table_df,
    make_log_file_rows,
    make_df,
)

# Synthetic malformed lines, mapped to their expected reject reasons.
MALFORMED_LINE_REASONS = {
    None: "blank",
    "": "blank",
    "   ": "blank",
    "\t": "too_few_tokens",
    "\tat a.B.c(B.java:1)": "too_few_tokens",
    f"11:30:00.000 {HIT}  ": "too_few_tokens",
    " " + entry("11:30:00.000"): "bad_time",
    entry("1:04:23.777"): "bad_time",
    entry("11:04:23.7"): "bad_time",
    entry("24:00:00.000"): "bad_time",
}


def test_parsed_fields_match_the_reference_parser(spark, awkward_tables):
    lines = awkward_tables["log_lines"]
    parsed = parsing.parse_logs(make_table_df(spark, lines)).select(
        "line", "tod_ms", "level", "payload"
    )
    assert_rows_equal(parsed, [(row.line, *fields(row.line)[:3]) for row in lines])


def test_validation_flags_or_drops_malformed_lines(spark):
    valid_line = "11:30:00.000 [pool 1] whatever"
    lines = make_table_df(
        spark, make_log_file_rows([*MALFORMED_LINE_REASONS, valid_line])
    )
    assert_rows_equal(
        parsing.validate_logs(lines).select("line", "reject_reason"),
        [*MALFORMED_LINE_REASONS.items(), (valid_line, None)],
    )
    assert_rows_equal(
        parsing.validate_logs(lines, "drop").select("line"), [(valid_line,)]
    )
    with pytest.raises(SettingError):
        parsing.validate_logs(lines, "ignore")


def test_strict_validation_reports_the_malformed_line_even_if_no_column_is_read(spark):
    assert parsing.validate_logs(
        make_table_df(spark, make_log_file_rows(golden.LOG_LINES)), "fail"
    ).count() == len(golden.LOG_LINES)
    with pytest.raises(
        SparkRuntimeException,
        match='too_few_tokens.*"file_id":7,"byte_offset":44,"line":"cut off"',
    ):
        parsing.validate_logs(
            make_table_df(
                spark, make_log_file_rows([golden.LOG_LINES[0], "cut off"], file_id=7)
            ),
            "fail",
        ).count()


def test_lengths_are_in_utf16_units(spark):
    lines = make_table_df(
        spark, make_log_file_rows(["abc", "größe", "a\U0001f600", "", None])
    )
    lengths = parsing.flag_matches(parsing.parse_logs(lines), STANDARD).select(
        "payload_len"
    )
    assert_rows_equal(lengths, [(3,), (5,), (3,), (0,), (None,)])


def test_time_prefilter_keeps_all_lines_in_range(spark):
    times = ["11:04:23.777", "11:04:23.778", "15:48:08.257", "15:48:08.258"]
    logs = parsing.parse_logs(
        make_table_df(spark, make_log_file_rows([*times, *map(entry, times)]))
    )
    filtered = filters.filter_time_range(
        filters.prefilter_time_range(logs, STANDARD), STANDARD
    )
    assert_rows_equal(
        filtered.select("line"),
        [(text,) for time in times[1:3] for text in (time, entry(time))],
    )


@pytest.mark.parametrize(
    "pattern",
    [DEFAULT_PATTERN, "([A-Z][5-9][f-w]){3,}", "(a|ae|e1|1){2,4}", "(ae1){1,1}"],
)
def test_unrolling_preserves_matches(spark, pattern):
    rng = random.Random(0)
    fragments = ["ae1", "cg3", "A5f", "Z9w"] * 6 + ["a", "e1", "a5f", "-"]
    texts = [
        ("".join(rng.choices(fragments, k=rng.randrange(40))),) for _ in range(2000)
    ]
    original, unrolled = (
        regexp_extract_all("text", lit(regex), 0)
        for regex in (pattern, patterns.unroll_pattern(pattern))
    )
    assert patterns.unroll_pattern(pattern) != pattern
    assert make_df(spark, texts, "text STRING").filter(original != unrolled).isEmpty()


@pytest.mark.parametrize(
    "pattern",
    ["(a|){2,3}", r"(a)\1{2,}", "(ab){2,3}?", "x(ab){2,}", "(a+){2,}", "(ab){0,2}"],
)
def test_unrolling_leaves_unsupported_patterns_unchanged(pattern):
    assert patterns.unroll_pattern(pattern) == pattern


def test_patterns_are_validated_as_java_regexes(spark):
    assert patterns.get_pattern_error(spark, r"\p{Alpha}++(?<name>x)") is None
    assert "Unclosed character class" in patterns.get_pattern_error(spark, "[a")
    assert patterns.get_pattern_error(spark, "(?P<name>x)")


@pytest.mark.parametrize(
    ("start", "label"),
    [
        ("11:00:00.000", "11:00 - 11:05"),
        ("11:00:05.000", "11:00:05 - 11:05:05"),
        ("11:00:00.500", "11:00:00.500 - 11:05:00.500"),
        ("23:55:00.000", "23:55 - 00:00"),
    ],
)
def test_short_labels_omit_zeros_and_wrap_at_midnight(start, label):
    assert (
        clock.interval_labels(Settings(interval_minutes=5, start=start), short=True)[0]
        == label
    )


def test_invalid_text_settings_fall_back_to_defaults_with_a_warning(caplog):
    raw_settings = {
        "interval_minutes": "five",
        "num_files": "0",
        "start": None,
        "end": "12:00:00.000",
    }
    assert Settings.from_text(raw_settings) == Settings(end="12:00:00.000")
    assert all(
        f"{name} is" in caplog.text
        for name in ("interval_minutes", "num_files", "start")
    )
    raw_settings = {"interval_minutes": "15", "num_files": "3"}
    assert Settings.from_text(raw_settings) == Settings(
        interval_minutes=15, num_files=3
    )


def test_window_width_must_divide_a_day_evenly():
    with pytest.raises(SettingError):
        clock.window_width_ms(7)
