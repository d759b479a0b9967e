-- Sessions per user, split at gaps over 1800 seconds. Rows are collapsed to distinct seconds
-- first, so repeated rows at one second always fall in the same session.
WITH t AS (
  SELECT userid, unix_time, count(*) AS n FROM search_results GROUP BY userid, unix_time
), g AS (
  SELECT userid, unix_time, n,
         CASE WHEN unix_time - lag(unix_time) OVER (PARTITION BY userid ORDER BY unix_time) <= 1800
              THEN 0 ELSE 1 END AS start
  FROM t
), s AS (
  SELECT userid, unix_time, n,
         sum(start) OVER (PARTITION BY userid ORDER BY unix_time ROWS UNBOUNDED PRECEDING) AS session
  FROM g
)
SELECT userid, min(unix_time) AS session_start, max(unix_time) AS session_end,
       CAST(sum(n) AS BIGINT) AS searches
FROM s GROUP BY userid, session
