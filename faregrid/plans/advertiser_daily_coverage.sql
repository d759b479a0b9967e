-- Per day and advertiser, searches listing it, the day's searches and the share.
WITH rows AS (
  SELECT row_number() OVER () AS row_id, * FROM search_results
), hotels AS (
  SELECT row_id, date_of_search, unnest(map_values(hotelresults)) AS hotel FROM rows
), names AS (
  SELECT DISTINCT row_id, date_of_search, unnest(map_keys(hotel.advertisers)) AS advertiser FROM hotels
), listed AS (
  SELECT date_of_search, advertiser, count(*) AS searches FROM names GROUP BY 1, 2
), per_day AS (
  SELECT date_of_search, count(*) AS day_searches FROM search_results GROUP BY 1
)
SELECT l.date_of_search, l.advertiser, l.searches, d.day_searches, l.searches / d.day_searches AS share
FROM listed l JOIN per_day d ON l.date_of_search = d.date_of_search
