-- Lines of every file whose base name matches *.txt, tagged with the base name.
SELECT regexp_replace(path, '^.*/', '') AS source, path, line_no, line
FROM temperature_lines
WHERE regexp_full_match(regexp_replace(path, '^.*/', ''), '.*\.txt', 's')
