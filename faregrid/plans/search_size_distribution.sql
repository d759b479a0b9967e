-- Searches per number of listed hotels.
SELECT CAST(cardinality(hotelresults) AS INTEGER) AS hotels, count(*) AS searches
FROM search_results GROUP BY 1
