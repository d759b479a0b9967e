-- Per hotel, each advertiser offering the hotel's lowest price.
WITH hotels AS (
  SELECT userid, unix_time, date_of_search,
         unnest(map_keys(hotelresults)) AS hotelid,
         unnest(map_values(hotelresults)) AS hotel
  FROM search_results
), advertisers AS (
  SELECT userid, unix_time, date_of_search, hotelid,
         unnest(map_keys(hotel.advertisers)) AS advertiser,
         unnest(map_values(hotel.advertisers)) AS deals
  FROM hotels
), deals AS (
  SELECT userid, unix_time, date_of_search, hotelid, advertiser, unnest(deals) AS deal
  FROM advertisers
), offers AS (
  SELECT userid, unix_time, date_of_search, hotelid, advertiser,
         deal.eurocents AS eurocents, deal.breakfast AS breakfast
  FROM deals
), hotel_min AS (
  SELECT hotelid, min(eurocents) AS cheapest_price FROM offers GROUP BY hotelid HAVING min(eurocents) IS NOT NULL
)
SELECT DISTINCT o.hotelid, o.advertiser, h.cheapest_price
FROM offers o JOIN hotel_min h ON o.hotelid = h.hotelid AND o.eurocents = h.cheapest_price
