-- Offers below a third or above three times their hotel's median price.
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
), priced AS (SELECT * FROM offers WHERE eurocents IS NOT NULL),
ordered AS (
  SELECT hotelid, eurocents,
         row_number() OVER (PARTITION BY hotelid ORDER BY eurocents) AS pos,
         count(*) OVER (PARTITION BY hotelid) AS n
  FROM priced
), medians AS (
  SELECT hotelid, eurocents AS hotel_median FROM ordered WHERE pos = (n + 1) // 2
)
SELECT p.userid, p.unix_time, p.hotelid, p.advertiser, p.eurocents, p.breakfast, m.hotel_median
FROM priced p JOIN medians m ON p.hotelid = m.hotelid
WHERE 3 * CAST(p.eurocents AS BIGINT) < m.hotel_median OR CAST(p.eurocents AS BIGINT) > 3 * CAST(m.hotel_median AS BIGINT)
