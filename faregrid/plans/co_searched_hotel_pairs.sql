-- Hotel pairs listed together in at least five rows.
WITH rows AS (SELECT row_number() OVER () AS row_id, hotelresults FROM search_results),
k AS (SELECT row_id, unnest(map_keys(hotelresults)) AS hotelid FROM rows)
SELECT a.hotelid AS hotel_a, b.hotelid AS hotel_b, count(*) AS searches
FROM k a JOIN k b ON a.row_id = b.row_id AND a.hotelid < b.hotelid
GROUP BY a.hotelid, b.hotelid HAVING count(*) >= 5
