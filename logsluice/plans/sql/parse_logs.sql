SELECT file_id, byte_offset, line, tod_ms, level, payload FROM logs
