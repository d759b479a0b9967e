-- Per day, searches and those with a priced breakfast deal.
WITH rows AS (
  SELECT row_number() OVER () AS row_id, * FROM search_results
), hotels AS (
  SELECT row_id, userid, unix_time, date_of_search,
         unnest(map_keys(hotelresults)) AS hotelid,
         unnest(map_values(hotelresults)) AS hotel
  FROM rows
), advertisers AS (
  SELECT row_id, userid, unix_time, date_of_search, hotelid,
         unnest(map_keys(hotel.advertisers)) AS advertiser,
         unnest(map_values(hotel.advertisers)) AS deals
  FROM hotels
), deals AS (
  SELECT row_id, userid, unix_time, date_of_search, hotelid, advertiser, unnest(deals) AS deal
  FROM advertisers
), offers AS (
  SELECT row_id, userid, unix_time, date_of_search, hotelid, advertiser,
         deal.eurocents AS eurocents, deal.breakfast AS breakfast
  FROM deals
), flagged AS (
  SELECT DISTINCT row_id FROM offers WHERE breakfast AND eurocents IS NOT NULL
)
SELECT r.date_of_search, count(*) AS searches, count(f.row_id) AS with_breakfast,
       count(f.row_id) / count(*) AS share
FROM rows r LEFT JOIN flagged f ON r.row_id = f.row_id
GROUP BY r.date_of_search
