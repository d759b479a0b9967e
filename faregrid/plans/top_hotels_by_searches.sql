-- Hotels of competition rank 100 or better by searches listing them.
WITH k AS (SELECT unnest(map_keys(hotelresults)) AS hotelid FROM search_results),
c AS (SELECT hotelid, count(*) AS searches FROM k GROUP BY hotelid),
r AS (SELECT hotelid, searches, CAST(rank() OVER (ORDER BY searches DESC) AS INTEGER) AS rank FROM c)
SELECT hotelid, searches, rank FROM r WHERE rank <= 100
