-- Per advertiser, deals, hotels, searches and breakfast share.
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
), counts AS (
  SELECT advertiser, count(DISTINCT hotelid) AS hotels, count(DISTINCT row_id) AS searches
  FROM advertisers GROUP BY advertiser
), deal_counts AS (
  SELECT advertiser, count(*) AS offers,
         count(*) FILTER (WHERE breakfast) AS t, count(breakfast) AS flagged
  FROM offers GROUP BY advertiser
)
SELECT c.advertiser, coalesce(d.offers, 0) AS offers, c.hotels, c.searches,
       CASE WHEN d.flagged > 0 THEN d.t / d.flagged END AS breakfast_share
FROM counts c LEFT JOIN deal_counts d ON c.advertiser = d.advertiser
