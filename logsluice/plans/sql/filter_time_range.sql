SELECT file_id, byte_offset, line, tod_ms FROM logs WHERE in_range
