"""DataFrame-to-DataFrame operators that can be chained with ``DataFrame.transform``.

Parameter names indicate the expected input schema:

* ``lines``: raw rows with a ``line`` column;
* ``logs``: lines with nullable ``tod_ms``, ``level`` and ``payload`` columns (``parse_logs``);
* ``entries``: well-formed lines only, with those three columns (``parse_entries`` or the log table).

Other columns, such as ``file_id``, ``byte_offset``, ``host`` and ``log_date``, pass through, and an
operator requires only the columns that it references.
"""
