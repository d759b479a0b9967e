-- Rows of the staged batch.
SELECT count(*) AS raw_count FROM search_staging
