"""Small test tables with many edge cases. All text, including malformed lines, is synthetic.

Timestamps fall on or near range, window and day boundaries, so they often tie or are exactly
one window apart. Offsets jump by hundreds of kilobytes, so files span many blocks.
"""

import bz2
import gzip
import random
from datetime import date, datetime, time, timedelta

from tests.support import HIT, Line, entry, instance, make_log_file_rows

DAYS = [date(2025, 3, day) for day in (8, 9, 10, 14, 15)]
HOSTS = [
    "alpha",
    "alpha",
    "alpha",
    "beta",
    "Beta",
    "unknown",
    "",
    "ünï\U0001f600",
    None,
]
LEVELS = (
    ["ERROR"] * 8
    + ["WARN"] * 5
    + ["INFO"] * 3
    + ["DEBUG", "TRACE", "error", "ERROR:", '"a",1]', "A\tB", ""]
)
BASE_TIMES = [
    "00:00:00.000",
    "02:00:00.000",
    "11:04:23.777",
    "15:48:08.258",
    "23:45:00.000",
]
EDGE_CASE_SUFFIXES = [
    "\t",
    "\u00a0",
    "\u2028",
    "\u0085",
    "\x00",
    "\U0001f600",
    "\ufffd",
    '"',
    ",",
    "\\",
    '\\"',
    "é",
]
MALFORMED_LINES = [
    None,
    "",
    "   ",
    "\t",
    "11:30:00.000",
    "11:30:00.000 [main]   ",
    f"11:30:00.000 {HIT}",
    f"11:30:00.000\t[main]\tERROR\t-\t{HIT}",
    f" 11:30:00.000 [main] ERROR - {HIT}",
    f"\ufeff11:30:00.000 [main] ERROR - {HIT}",
    f"11:30:00.000  [main] ERROR - {HIT}",
    f"24:00:00.000 [main] ERROR - {HIT}",
    f"11:60:00.000 [main] WARN  - {HIT}",
    f"1:04:23.777 [main] ERROR - {HIT}xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    f"\u0661\u0661:30:00.000 [main] ERROR - {HIT}",
    f"11:30:00.000\u2028 [main] ERROR - {HIT}",
    "ERROR ERROR INFO",
    "\tat app.Store.write(Store.java:12)",
    "app.Step$AbortedException",
    "app.StoreException: write failed",
    "Caused by: app.DiskError: \u2028",
    "Caused by: app.LinkException\u2028",
    "Caused by: app.PeerGoneException: gone",
    "app.NotAnException at all",
    "Exception",
]


def build_tables(seed=1):
    rng = random.Random(seed)
    files = [_make_log_file(rng, file_id) for file_id in range(1, 41)]
    lines = [line for file in files for line in file]
    lines += rng.choices(lines, k=150)
    rng.shuffle(lines)
    # Add a host with no tickets, since tickets cover almost the entire time range of the other hosts.
    lines += make_log_file_rows(
        [entry("11:59:59.999"), entry("12:00:00.000")], 41, "never ticketed"
    )
    return {
        "log_lines": lines,
        "log_files": [_make_file_metadata(rng, file) for file in files[2:]]
        + [_make_file_metadata(rng, _make_log_file(rng, 99))],
        "refetched_lines": [
            _make_refetched_line(rng, line) for line in rng.choices(lines[:80], k=250)
        ],
        "incidents": [_make_ticket(rng, ticket_id) for ticket_id in range(120)],
        "report_archive": [_make_archived_run(rng, run_id) for run_id in range(80)],
        "log_uploads": _make_uploads(
            "\r\n".join(line.line or "" for line in lines[:300])
        ),
        "report_requests": _make_report_requests(),
        "search_patterns": _make_watchlist_patterns(),
    }


def _random_timestamp(rng, day):
    base = datetime.combine(day, time.fromisoformat(rng.choice(BASE_TIMES)))
    return base + timedelta(
        minutes=5 * rng.randint(-2, 2),
        milliseconds=rng.choice([0, 0, 0, -1, 1, 70_000]),
    )


def _random_payload(rng):
    common = instance(rng.randrange(3))
    rare = instance(rng.randrange(3, 60))
    return rng.choice(
        [
            common,
            common,
            common,
            f"#{rare}{rng.choice(EDGE_CASE_SUFFIXES)}",
            f"{rng.choice(EDGE_CASE_SUFFIXES)}{common}<-{common}",
            f"{rare}<-{instance(rng.randrange(3, 400))}",
            "cg3" * rng.randint(4, 22),
            f"{common} done",
            "12345ms",
            "",
        ]
    )


def _random_log_text(rng, event_time):
    if rng.random() < 0.25:
        return rng.choice(MALFORMED_LINES)
    prefix = rng.choice(
        [
            "",
            "",
            "link 7 8 lost ",
            "saw  ERROR and  WARN 1  2 ",
            "- <*> a - ",
            " größe x1 ",
        ]
    )
    text = entry(
        event_time, rng.choice(LEVELS), prefix + _random_payload(rng)
    ) + rng.choice(["", "", "", "  "])
    thread = rng.choice(
        ["[main]"] * 12 + ["[pool 1]", "[]", "[a]b]", "[ x ]  ", "-", ""]
    )
    return text.replace("[main]", thread).replace(
        " - ", rng.choice([" - "] * 15 + [" app.Log - ", " "]), 1
    )


def _make_log_file(rng, file_id):
    host, day = rng.choice(HOSTS), rng.choice(DAYS)
    log_date = day if rng.random() < 0.9 else None
    lines, offset = [], rng.choice([0, 0, 0, 17])
    for _ in range(rng.choice([1, 3, 40, 90])):
        event_time = datetime.combine(day, _random_timestamp(rng, day).time())
        lag = timedelta(
            minutes=rng.choice([0, 0, 5, 15, 15, -3, 3000]),
            microseconds=rng.choice([0, 1, -1]),
        )
        text = _random_log_text(rng, event_time)
        lines.append(Line(file_id, offset, host, log_date, event_time + lag, text))
        size = len((text or "lost").encode()) + 1
        offset += rng.choice([size] * 8 + [1, size + 9, 300_000, 2_000_000])
    return lines


def _make_file_metadata(rng, file_lines):
    last = file_lines[-1]
    size = last.byte_offset + len((last.line or "").encode()) + 1
    size = rng.choice([size, size, size + 50, size // 2, last.byte_offset, 0, None])
    app = rng.choice(["shop", "shop", "mail", "unknown", None])
    return (
        last.file_id,
        f"logs/{last.file_id}.log",
        "listed-host",
        app,
        last.log_date,
        size,
        last.collected_at,
    )


def _make_refetched_line(rng, line):
    fetched_at = line.collected_at + timedelta(hours=rng.choice([-1, 0, 1, 1]))
    text = rng.choice([line.line, "", "repaired", "\ufffd", "\U0001f600", None])
    return (
        line.file_id,
        line.byte_offset + rng.choice([0, 0, 3]),
        line.host,
        line.log_date,
        fetched_at,
        text,
    )


def _make_ticket(rng, ticket_id):
    opened_at = _random_timestamp(rng, rng.choice(DAYS)) + timedelta(
        microseconds=rng.choice([0, 0, -1, 1])
    )
    duration_minutes = rng.choice([-5, 0, 5, 10, 15, 60, 3000, 4_000_000])
    closed_at = opened_at + timedelta(
        minutes=duration_minutes, microseconds=rng.choice([0, 0, 2])
    )
    return (
        ticket_id,
        rng.choice(HOSTS),
        opened_at,
        rng.choice([closed_at] * 9 + [None]),
        "high",
    )


def _make_archived_run(rng, run_id):
    keys, values = ["INFO", "", " a ", "a,b", "a\tb", '"', "\U0001f600"], [
        "0",
        "7",
        "007",
        "9999999999",
    ]
    values += ["-3", "", "12345678901", "4 ", "5\u2028", "\u0663"]
    lines = [
        rng.choice(keys) + rng.choice(",\t") + rng.choice(values) for _ in range(8)
    ]
    lines = rng.choice([lines, lines, lines * 2, [*lines, None, "12"], [], None])
    finished_at = rng.choice([datetime(2025, 3, 1), datetime(2025, 3, 2), None])
    return (
        run_id,
        rng.choice(HOSTS[2:]),
        rng.choice(DAYS[:2]),
        rng.randint(1, 5),
        finished_at,
        lines,
    )


def _make_uploads(log_text):
    files = [
        ("entries.log.gz", gzip.compress(log_text.encode())),
        ("unix.log", b"one\n\n two \none\n"),
        ("unix.log", b"one\n\n two \none\n"),
        ("windows (1).txt", b"\xef\xbb\xbfone\r\ntwo\r\n\r\n"),
        ("mixed.log", "one\rtwo\u2028still two\x0b\u0085\n\rlast".encode()),
        ("latin.log", b"gr\xf6\xdfe \xe2\x82 cut\n\xff"),
        (
            "two members.log.gz",
            gzip.compress(b"\xef\xbb\xbfone\ntw") + gzip.compress(b"o\n"),
        ),
        ("two streams.log.bz2", bz2.compress(b"one\r\n") + bz2.compress(b"two")),
        ("nothing.log.gz", gzip.compress(b"")),
        ("nothing.log.bz2", bz2.compress(b"")),
        ("mark only.log", b"\xef\xbb\xbf"),
        ("line end only.log", b"\n"),
        ("12:00 [a]*{b}?=%20#ü.log", b"odd name\n"),
        ("plain.deflate", b"not compressed\n"),
        ("a:b" * 200 + ".gz", gzip.compress(b"long name")),
        ("", b"no name\n"),
        ("_hidden=1.log", b"hidden\n"),
        (".hidden.log", b"hidden\n"),
        ("..", b"hidden\n"),
        ("empty.log.gz", b""),
        ("null.log", None),
    ]
    return [
        (index - 2, name, datetime(2025, 3, 9), content)
        for index, (name, content) in enumerate(files)
    ]


def _make_report_requests():
    requests = [
        (None, 1, None, None, None, None, None),
        (None, 1, "[0-9]+ms$", "0", "11:04:23.777", "15:48:08.258", "3"),
        (DAYS[1], 1, None, None, "15:00:00.000", "11:00:00.000", "0"),
        (None, 2, None, "five", None, "never", "many"),
        (None, 2, "", "7", "11:04:05.000", None, "4"),
        (DAYS[0], 2, None, "5", "11:04:23.777", None, None),
        (DAYS[0], 2, None, "5", "11:04:23.777", None, None),
        (DAYS[1], 2, None, "100000", "23:59:59.999", None, None),
        (None, 3, "(", "0", "noon", "never", "2"),
        (DAYS[2], 3, None, None, None, None, None),
        (date(2020, 1, 1), 3, None, None, None, None, None),
        (None, 4, "^$|ms", "-1", "noon", None, None),
        (DAYS[1], 4, None, None, None, None, None),
        (None, None, None, None, None, None, None),
        (None, 5, None, None, None, None, None),
        (None, 1, None, None, None, "24:00:00.000", None),
        (None, 2, None, "-5", None, None, None),
        (None, 2, None, None, "9:00", None, None),
        (None, 4, "[a-", None, None, None, None),
    ]
    return [(request_id, *request) for request_id, request in enumerate(requests)]


def _make_watchlist_patterns():
    regexes = [
        "(cg3){6,}",
        "(cg3){6,}",
        "^#",
        r"^\d+ms$",
        "<-",
        "",
        "never there",
        "(unclosed",
        None,
    ]
    return [(pattern_id, "watched", regex) for pattern_id, regex in enumerate(regexes)]
