-- Stored table after replacing the days a clean re-delivered batch covers.
WITH batch AS (
  SELECT userid, unix_time, hotelresults,
         CASE WHEN unix_time >= 253402300800 THEN '9999-12-31'
         ELSE strftime(make_timestamp(unix_time * 1000000), '%Y-%m-%d') END AS date_of_search
  FROM search_staging
  WHERE userid IS NOT NULL AND unix_time IS NOT NULL
)
SELECT userid, unix_time, hotelresults, date_of_search FROM search_results
WHERE date_of_search NOT IN (SELECT date_of_search FROM batch)
UNION ALL
SELECT userid, unix_time, hotelresults, date_of_search FROM batch
