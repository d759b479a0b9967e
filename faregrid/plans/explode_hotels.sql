-- One row per hotel entry of every stored search.
SELECT userid, unix_time, date_of_search,
       unnest(map_keys(hotelresults)) AS hotelid,
       unnest(map_values(hotelresults)) AS advertisers
FROM search_results
