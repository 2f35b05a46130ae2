SELECT file_id, byte_offset, line, payload FROM logs WHERE hit
