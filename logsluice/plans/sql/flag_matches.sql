SELECT file_id, byte_offset, hit, in_range, payload_len FROM logs
