-- Per day, rows and distinct users.
SELECT date_of_search, count(*) AS searches, count(DISTINCT userid) AS users
FROM search_results GROUP BY date_of_search
