"""Golden data: a short log covering every boundary of the standard settings, with hand-computed reports."""

LOG_LINES = [
    "10:58:00.000 [main] ERROR - ae1bf2cg3A5fB6g",
    "11:00:00.000 [main] ERROR - ae1bf2cg3A5fB6g",
    "11:04:23.777 [main] ERROR - ae1bf2cg3A5fB6g",
    "11:04:23.778 [main] INFO  - xxae1bf2cg3A5fB6gyy",
    "11:09:23.776 [main] ERROR - ae1bf2cg3A5fB6g",
    "11:09:23.777 [main] ERROR - ae1bf2cg3A5fB6gZ9w",
    "11:14:23.777 [main] ERROR - xxxxxae1bf2cg3A5fB6gyyyyy",
    "11:20:00.000 [main] DEBUG - ae1bf2cg3A5f",
    "11:21:00.000 [main] INFO  - retry after ERROR seen",
    "11:22:00.000 [main] WARN  - ae1bf2cg3A5fB6g done",
    "11:23:00.000 [main] TRACE - ae1bf2cg3A5fB6g",
    "15:48:08.257 [main] WARN  - ae1bf2cg3A5fB6g  ",
    "15:48:08.258 [main] WARN  - ae1bf2cg3A5fB6g",
    "16:00:00.000 [main] ERROR - ae1bf2cg3A5fB6g",
]

# Expected report file lines, keyed by mode.
EXPECTED_REPORTS = {
    1: ["DEBUG\t0", "ERROR\t3", "INFO\t1", "TRACE\t1", "WARN\t1"],
    2: [
        "10:54:23.777 - 10:59:23.777,1",
        "11:04:23.777 - 11:09:23.777,4",
        "11:09:23.777 - 11:14:23.777,1",
        "15:54:23.777 - 15:59:23.777,1",
    ],
    3: ["INFO,2", "WARN,3", "DEBUG,1", "ERROR,8"],
    4: ["ERROR\t25", "INFO\t19", "TRACE\t15", "WARN\t15"],
}
