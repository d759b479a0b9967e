-- Staged rows with a time outside 2020-2029 in seconds.
SELECT userid, unix_time FROM search_staging
WHERE unix_time IS NOT NULL AND (unix_time < 1577836800 OR unix_time >= 1893456000)
