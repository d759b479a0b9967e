-- Per advertiser and hotel, cheapest breakfast deal minus cheapest deal without.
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
), m AS (
  SELECT advertiser, hotelid,
         min(eurocents) FILTER (WHERE breakfast) AS with_breakfast,
         min(eurocents) FILTER (WHERE NOT breakfast) AS without_breakfast
  FROM offers WHERE eurocents IS NOT NULL AND breakfast IS NOT NULL
  GROUP BY advertiser, hotelid
)
SELECT advertiser, hotelid, with_breakfast, without_breakfast,
       CAST(with_breakfast - without_breakfast AS INTEGER) AS premium
FROM m WHERE with_breakfast IS NOT NULL AND without_breakfast IS NOT NULL
