-- Per event day, kept lines, largest arrival delay and late lines.
WITH fields AS (
  SELECT file_name, line_no, arrived_at, value, string_split(value, chr(1)) AS f
  FROM search_lines
), keyed AS (
  SELECT file_name, line_no, arrived_at, value,
         CASE WHEN f[1] = '\N' THEN NULL ELSE f[1] END AS userid,
         CASE WHEN regexp_matches(f[2], '^([+-]?[0-9]+)(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(f[2], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS unix_time
  FROM fields
), timed AS (
  SELECT *, strftime(make_timestamp(unix_time * 1000000), '%Y-%m-%d') AS date_of_search,
         CAST(epoch(arrived_at) AS BIGINT) AS arrival_second,
         (unix_time // 86400 + 1) * 86400 AS day_end
  FROM keyed
  WHERE userid IS NOT NULL AND unix_time >= 1577836800 AND unix_time < 1893456000
)
SELECT date_of_search, count(*) AS lines, max(arrival_second - unix_time) AS max_delay_seconds,
       count(*) FILTER (WHERE arrival_second >= day_end + 172800) AS late_lines
FROM timed GROUP BY date_of_search
