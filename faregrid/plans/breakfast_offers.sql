-- Deals whose breakfast flag is true.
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
)
SELECT userid, unix_time, date_of_search, hotelid, advertiser, eurocents, breakfast FROM offers WHERE breakfast
