-- Staged rows with user and time.
SELECT userid, unix_time, hotelresults FROM search_staging WHERE userid IS NOT NULL AND unix_time IS NOT NULL
