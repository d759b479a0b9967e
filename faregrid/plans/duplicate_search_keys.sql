-- Search keys held by two or more rows.
SELECT userid, unix_time, count(*) AS rows
FROM search_results GROUP BY userid, unix_time HAVING count(*) > 1
