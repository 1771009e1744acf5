-- Landed lines classified: year from the base name, three comma fields, a signed 32-bit value.
WITH f AS (
  SELECT path, line_no,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(path, '^.*/', ''), '[0-9]+'), '') AS INTEGER) AS year,
         string_split(line, ',') AS parts
  FROM temperature_lines
), v AS (
  SELECT *, regexp_replace(parts[3], '^[ \t\r\n\v\f]+|[ \t\r\n\v\f]+$', '', 'g') AS raw_value
  FROM f
), c AS (
  SELECT *,
    CASE WHEN year IS NULL THEN 'no_year'
         WHEN len(parts) <> 3 THEN 'field_count'
         WHEN NOT regexp_full_match(raw_value, '[+-]?[0-9]+') OR TRY_CAST(raw_value AS INTEGER) IS NULL THEN 'bad_value'
         ELSE 'ok' END AS status
  FROM v
)
SELECT path, line_no, year,
       CASE WHEN status = 'ok' THEN parts[1] END AS area,
       CASE WHEN status = 'ok' THEN parts[2] END AS type,
       CASE WHEN status = 'ok' THEN TRY_CAST(raw_value AS INTEGER) END AS value,
       status
FROM c
