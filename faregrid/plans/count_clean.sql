-- Rows of the stored table.
SELECT count(*) AS clean_count FROM search_results
