-- Unusable landed lines and why.
SELECT path, line_no, status FROM ({parse_reading_lines}) WHERE status <> 'ok'
