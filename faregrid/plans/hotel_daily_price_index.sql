-- Per day and hotel, over contests with a priced deal: count, median (ceil(n/2)-th smallest),
-- lowest and highest of each contest's lowest advertiser bid.
WITH rows AS (
  SELECT row_number() OVER () AS row_id, * FROM search_results
), hotels AS (
  SELECT row_id, date_of_search, unnest(map_keys(hotelresults)) AS hotelid,
         unnest(map_values(hotelresults)) AS hotel
  FROM rows
), advertisers AS (
  SELECT row_id, date_of_search, hotelid, unnest(map_values(hotel.advertisers)) AS deals FROM hotels
), deals AS (
  SELECT row_id, date_of_search, hotelid, unnest(deals) AS deal FROM advertisers
), lows AS (
  SELECT row_id, date_of_search, hotelid, min(deal.eurocents) AS low
  FROM deals WHERE deal.eurocents IS NOT NULL
  GROUP BY row_id, date_of_search, hotelid
), ordered AS (
  SELECT date_of_search, hotelid, low,
         row_number() OVER (PARTITION BY date_of_search, hotelid ORDER BY low) AS pos,
         count(*) OVER (PARTITION BY date_of_search, hotelid) AS n
  FROM lows
)
SELECT date_of_search, hotelid, max(n) AS contests,
       min(low) FILTER (WHERE pos = (n + 1) // 2) AS median_best_price,
       min(low) AS lowest_best_price, max(low) AS highest_best_price
FROM ordered GROUP BY date_of_search, hotelid
