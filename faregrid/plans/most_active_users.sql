-- Users of competition rank 20 or better by searches.
WITH c AS (SELECT userid, count(*) AS searches FROM search_results GROUP BY userid),
r AS (SELECT userid, searches, CAST(rank() OVER (ORDER BY searches DESC) AS INTEGER) AS rank FROM c)
SELECT userid, searches, rank FROM r WHERE rank <= 20
