-- The year-partitioned readings table created from landed files.
SELECT parts[1] AS area,
       CASE WHEN len(parts) >= 2 THEN parts[2] END AS type,
       CASE WHEN len(parts) >= 3 AND regexp_full_match(parts[3], '[+-]?[0-9]+') THEN TRY_CAST(parts[3] AS INTEGER) END AS value,
       year
FROM (
  SELECT string_split(line, ',') AS parts,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(path, '^.*/', ''), '[0-9]+'), '') AS INTEGER) AS year
  FROM temperature_lines
) WHERE year IS NOT NULL
