-- Every offer at rank 1 by ascending price, NULL first, within advertiser and hotel.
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
), ranked AS (
  SELECT advertiser, hotelid, eurocents,
         rank() OVER (PARTITION BY advertiser, hotelid ORDER BY eurocents ASC NULLS FIRST) AS r
  FROM offers
)
SELECT advertiser, hotelid, eurocents AS cheapest_price FROM ranked WHERE r = 1
