-- Per search key, per-hotel cheapest breakfast prices in hotel id order, NULLs left out.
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
), per_hotel AS (
  SELECT userid, unix_time, hotelid, min(eurocents) AS m
  FROM offers WHERE breakfast
  GROUP BY userid, unix_time, hotelid
)
SELECT userid, unix_time,
       coalesce(list(m ORDER BY hotelid) FILTER (WHERE m IS NOT NULL), []::INTEGER[]) AS cheapest_prices
FROM per_hotel
GROUP BY userid, unix_time
