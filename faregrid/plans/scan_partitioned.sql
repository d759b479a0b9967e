-- All stored rows.
SELECT userid, unix_time, hotelresults, date_of_search FROM search_results
