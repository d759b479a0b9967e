-- Landed lines without user or time, with the reason.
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
SELECT file_name, line_no, value,
       CASE WHEN userid IS NULL AND unix_time IS NULL THEN 'no_user_no_time'
            WHEN userid IS NULL THEN 'no_user' ELSE 'no_time' END AS reason
FROM keyed WHERE userid IS NULL OR unix_time IS NULL
