-- Every stored row with its breakfast list, NULL when empty.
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
), per_hotel AS (
  SELECT row_id, hotelid, min(eurocents) AS m
  FROM offers WHERE breakfast AND eurocents IS NOT NULL
  GROUP BY row_id, hotelid
), lists AS (
  SELECT row_id, list(m ORDER BY hotelid) AS cheapest_prices FROM per_hotel GROUP BY row_id
)
SELECT r.userid, r.unix_time, l.cheapest_prices FROM rows r LEFT JOIN lists l ON r.row_id = l.row_id
