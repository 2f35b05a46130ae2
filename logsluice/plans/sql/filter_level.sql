SELECT file_id, byte_offset, line FROM logs WHERE level = 'ERROR'
