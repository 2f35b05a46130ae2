"""Test queries on small inputs against hand-computed expected results."""

from datetime import timedelta

import pytest

from logsluice.plans.catalog import named_queries
from tests.support import (
    DAY,
    HIT,
    NOON,
    assert_rows_equal,
    entry,
    instance,
    make_log_file_rows,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: named_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def after_noon(minutes, **timedelta_kwargs):
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def make_errors_at(*minutes, message=HIT):
    return [entry(after_noon(minute), message=message) for minute in minutes]


def make_ticket_rows(*rows):
    return [(incident_id, *row, None) for incident_id, row in enumerate(rows)]


def test_unticketed_error_streaks(answer):
    hosts = ["open", "forgotten", "closed", "soon", "late", "none"]
    lines = [
        line
        for file_id, host in enumerate(hosts)
        for line in make_log_file_rows(make_errors_at(1, 2, 6), file_id, host)
    ]
    tickets = make_ticket_rows(
        ("OPEN", after_noon(-1), None),
        ("forgotten", after_noon(0, days=-2), None),
        ("closed", after_noon(-9), after_noon(0)),
        ("soon", after_noon(39), after_noon(45)),
        ("late", after_noon(40), after_noon(45)),
    )
    expected = [
        (host, after_noon(0), after_noon(10), 2, 3, 2)
        for host in ("forgotten", "closed", "late", "none")
    ]
    assert_rows_equal(
        answer("unticketed_error_streaks", log_lines=lines, incidents=tickets), expected
    )


def test_redelivery_report(answer):
    hit, miss, info = make_log_file_rows(
        [
            *make_errors_at(0),
            *make_errors_at(1, message="plain"),
            entry(after_noon(2), "INFO"),
        ]
    )
    expected = [("alpha", "ERROR", 2, 3, 1, 1, 3), ("alpha", "INFO", 1, 0, 1, 0, 1)]
    assert_rows_equal(
        answer("redelivery_report", log_lines=[hit, hit, miss, miss, miss, info]),
        expected,
    )


def test_gaps_after_repair(answer):
    collected_lines = [
        (1, offset, "alpha", DAY, NOON, text)
        for offset, text in [(0, "123456789"), (10, "12"), (20, None)]
    ]
    refetched_rows = [
        (0, after_noon(0), "1"),
        (10, after_noon(1), "123456789"),
        (20, after_noon(-1), "123456789"),
        (30, after_noon(1), "é"),
        (30, after_noon(1), "abcde"),
    ]
    result = answer(
        "gaps_after_repair",
        log_lines=collected_lines,
        refetched_lines=[
            (1, offset, "alpha", DAY, *rest) for offset, *rest in refetched_rows
        ],
        log_files=[(1, "a.log", "alpha", "app", DAY, 40, NOON)],
    )
    assert_rows_equal(result, [(1, 20, 30, 10), (1, 33, 40, 7)])


def test_level_distribution_per_incident(answer):
    lines = make_log_file_rows(
        [
            *make_errors_at(0, 1, 61),
            *make_errors_at(2, message="plain"),
            entry(after_noon(70), "WARN"),
        ]
    )
    tickets = make_ticket_rows(
        ("alpha", after_noon(0), after_noon(70)),
        ("alpha", after_noon(65), after_noon(0, days=3)),
        ("ALPHA", after_noon(0), after_noon(70)),
        ("alpha", after_noon(0), None),
    )
    result = answer(
        "level_distribution_per_incident", log_lines=lines, incidents=tickets
    )
    assert_rows_equal(result, [(0, "ERROR", 3, 2), (1, "WARN", 1, 1)])


def test_backtest_error_alerts(answer):
    # For alpha, windows ending at minutes 5 to 25 score 1, 1, 3, 2 and 2; for beta, three windows score 1.
    lines = make_log_file_rows(make_errors_at(1, 11, 12)) * 2 + make_log_file_rows(
        make_errors_at(1), 2, "beta"
    )
    tickets = make_ticket_rows(
        ("ALPHA", after_noon(4, microseconds=1), None),
        ("alpha", after_noon(20), after_noon(21)),
        ("beta", after_noon(-30), after_noon(-10)),
        (None, after_noon(0), None),
    )
    expected = [
        (1, 8, 5, 3, 3, 2, 59),
        (2, 3, 3, 0, 3, 2, 300),
        (3, 1, 1, 0, 3, 1, 659),
    ]
    assert_rows_equal(
        answer("backtest_error_alerts", log_lines=lines, incidents=tickets), expected
    )


def test_diagnose_incidents(answer):
    noisy_instance, shared_instance, alpha_only_instance = (
        instance(i) for i in range(3)
    )
    lines = make_log_file_rows(
        [
            *make_errors_at(1, 2, 3, message=noisy_instance),
            *make_errors_at(20, 50, message=f"{shared_instance}/{shared_instance}"),
        ]
    )
    lines += make_log_file_rows(
        [
            *make_errors_at(*range(10), message=noisy_instance),
            *make_errors_at(40, 60, message=shared_instance),
        ],
        2,
        "beta",
    )
    lines += make_log_file_rows(make_errors_at(5, message=alpha_only_instance), 3) * 2
    tickets = make_ticket_rows(
        ("alpha", after_noon(0), after_noon(60)),
        ("alpha", after_noon(0), after_noon(20)),
        ("alpha", after_noon(0), None),
    )
    # The scores 2^2 / 4 and 1^2 / 1 tie, and both rank above 3^2 / 13.
    expected = [
        (0, shared_instance, 2, 4, 1),
        (1, alpha_only_instance, 1, 1, 0),
        (2, None, None, None, None),
    ]
    assert_rows_equal(
        answer("diagnose_incidents", log_lines=lines, incidents=tickets), expected
    )


def test_level_rollup_by_app_and_host(answer):
    lines = make_log_file_rows(make_errors_at(0, 1)) + make_log_file_rows(
        make_errors_at(2, message=f"x{HIT}"), 2, "beta"
    )
    lines += make_log_file_rows(make_errors_at(3, message="plain"), 3, None)
    files = [(file_id, "a.log", None, "shop", DAY, 0, NOON) for file_id in (1, 2)]
    expected = [
        ("host", "shop", "alpha", "ERROR", 2, 2, 1, 15),
        ("host", "shop", "beta", "ERROR", 1, 1, 1, 16),
        ("host", "unknown", "unknown", "ERROR", 1, 0, 1, None),
        ("app", "shop", None, "ERROR", 3, 3, 2, 16),
        ("app", "unknown", None, "ERROR", 1, 0, 1, None),
        ("fleet", None, None, "ERROR", 4, 3, 3, 16),
    ]
    assert_rows_equal(
        answer("level_rollup_by_app_and_host", log_lines=lines, log_files=files),
        expected,
    )


def test_daily_error_change(answer):
    days = [DAY + timedelta(days=day_offset) for day_offset in (0, 1, 2, 4)]
    daily_entries = [
        make_errors_at(0, message="plain"),
        make_errors_at(0, 1),
        make_errors_at(0, 1, 2),
        make_errors_at(0),
    ]
    lines = [
        line
        for file_id, day in enumerate(days)
        for line in make_log_file_rows(daily_entries[file_id], file_id, "alpha", day)
    ]
    expected_metrics = [
        (1, 0, None, None),
        (2, 2, 0, None),
        (3, 3, 2, 0.5),
        (1, 1, None, None),
    ]
    assert_rows_equal(
        answer("daily_error_change", log_lines=lines),
        [("alpha", day, *row) for day, row in zip(days, expected_metrics)],
    )


def test_rolling_error_rate(answer):
    lines = make_log_file_rows(
        [
            *make_errors_at(0, 4),
            entry(after_noon(55), "INFO"),
            entry(after_noon(59), "INFO"),
            entry(after_noon(60), "WARN"),
            *make_errors_at(61),
        ]
    )
    expected = [
        ("alpha", after_noon(0), 2, 2, 2, 2, 1.0),
        ("alpha", after_noon(55), 2, 0, 4, 2, 0.5),
        ("alpha", after_noon(60), 2, 1, 4, 1, 0.25),
    ]
    assert_rows_equal(answer("rolling_error_rate", log_lines=lines), expected)
