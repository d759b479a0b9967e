-- Per landed file, lines, clean and rejected lines.
WITH fields AS (
  SELECT file_name, line_no, arrived_at, value, string_split(value, chr(1)) AS f
  FROM search_lines
), keyed AS (
  SELECT file_name, line_no, arrived_at, value,
         CASE WHEN f[1] = '\N' THEN NULL ELSE f[1] END AS userid,
         CASE WHEN regexp_matches(f[2], '^([+-]?[0-9]+)(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(f[2], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS unix_time
  FROM fields
)
SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE userid IS NOT NULL AND unix_time IS NOT NULL) AS clean_rows,
       count(*) FILTER (WHERE userid IS NULL OR unix_time IS NULL) AS rejected_rows
FROM keyed GROUP BY file_name
