-- Per re-delivered day, rows stored and rows arriving.
WITH batch AS (
  SELECT userid, unix_time, hotelresults,
         CASE WHEN unix_time >= 253402300800 THEN '9999-12-31'
         ELSE strftime(make_timestamp(unix_time * 1000000), '%Y-%m-%d') END AS date_of_search
  FROM search_staging
  WHERE userid IS NOT NULL AND unix_time IS NOT NULL
), delivered AS (SELECT date_of_search, count(*) AS delivered_rows FROM batch GROUP BY 1),
stored AS (SELECT date_of_search, count(*) AS stored_rows FROM search_results GROUP BY 1)
SELECT d.date_of_search, coalesce(s.stored_rows, 0) AS stored_rows, d.delivered_rows
FROM delivered d LEFT JOIN stored s ON d.date_of_search = s.date_of_search
