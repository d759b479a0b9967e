-- Rows per UTC day of the clean landed lines (user and time both present), as the catalog table
-- over the loaded location reports them.
WITH fields AS (
  SELECT string_split(value, chr(1)) AS f FROM search_lines
), keyed AS (
  SELECT CASE WHEN f[1] = '\N' THEN NULL ELSE f[1] END AS userid,
         CASE WHEN regexp_matches(f[2], '^([+-]?[0-9]+)(\.[0-9]*)?$')
              THEN TRY_CAST(regexp_extract(f[2], '^([+-]?[0-9]+)', 1) AS BIGINT) END AS unix_time
  FROM fields
)
SELECT CASE WHEN unix_time >= 253402300800 THEN '9999-12-31'
         ELSE strftime(make_timestamp(unix_time * 1000000), '%Y-%m-%d') END AS date_of_search,
       count(*) AS searches
FROM keyed
WHERE userid IS NOT NULL AND unix_time IS NOT NULL
GROUP BY 1
