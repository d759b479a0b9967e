-- Per pair and priced day, cheapest price and change since the previous listed day.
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
), per_day AS (
  SELECT advertiser, hotelid, date_of_search, min(eurocents) AS cheapest_price
  FROM offers GROUP BY advertiser, hotelid, date_of_search
  HAVING min(eurocents) IS NOT NULL
)
SELECT advertiser, hotelid, date_of_search, cheapest_price,
       lag(date_of_search) OVER w AS previous_day,
       lag(cheapest_price) OVER w AS previous_price,
       CAST(cheapest_price - lag(cheapest_price) OVER w AS INTEGER) AS change
FROM per_day
WINDOW w AS (PARTITION BY advertiser, hotelid ORDER BY date_of_search)
