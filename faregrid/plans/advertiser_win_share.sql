-- Per advertiser, contests entered and won (lowest bid, ties all win).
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
), bids AS (
  SELECT row_id, hotelid, advertiser, min(eurocents) AS bid
  FROM offers WHERE eurocents IS NOT NULL
  GROUP BY row_id, hotelid, advertiser
), contests AS (
  SELECT row_id, hotelid, min(bid) AS low, max(bid) AS high, count(*) AS bidders
  FROM bids GROUP BY row_id, hotelid
)
SELECT b.advertiser, count(*) AS contests, count(*) FILTER (WHERE b.bid = c.low) AS wins,
       count(*) FILTER (WHERE b.bid = c.low) / count(*) AS win_share
FROM bids b JOIN contests c ON b.row_id = c.row_id AND b.hotelid = c.hotelid
GROUP BY b.advertiser
