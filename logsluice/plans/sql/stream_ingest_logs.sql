SELECT DISTINCT file_id, byte_offset, host, log_date, tod_ms, level, payload FROM entries
