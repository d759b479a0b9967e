-- Per advertiser, entries, NULL and empty lists, deals, NULL prices and flags.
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
), entries AS (
  SELECT advertiser, count(*) AS entries,
         count(*) FILTER (WHERE deals IS NULL) AS null_lists,
         count(*) FILTER (WHERE len(deals) = 0) AS empty_lists
  FROM advertisers GROUP BY advertiser
), deal_rows AS (
  SELECT advertiser, unnest(deals) AS deal FROM advertisers
), deal_counts AS (
  SELECT advertiser, count(*) AS deals,
         count(*) FILTER (WHERE deal.eurocents IS NULL) AS null_prices,
         count(*) FILTER (WHERE deal.breakfast IS NULL) AS null_flags
  FROM deal_rows GROUP BY advertiser
)
SELECT e.advertiser, e.entries, e.null_lists, e.empty_lists, coalesce(d.deals, 0) AS deals,
       coalesce(d.null_prices, 0) AS null_prices, coalesce(d.null_flags, 0) AS null_flags
FROM entries e LEFT JOIN deal_counts d ON e.advertiser = d.advertiser
