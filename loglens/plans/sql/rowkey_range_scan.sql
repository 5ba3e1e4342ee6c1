-- Cells whose row key lies, as unsigned bytes, in [encode(1794096000000), encode(1794700800000)).
SELECT row_key, family, qualifier, version, value
FROM log_cells
WHERE row_key >= '\x00\x00\x01\xA1\xB8\x74\x6C\x00'::BLOB
  AND row_key < '\x00\x00\x01\xA1\xDC\x80\xF0\x00'::BLOB
