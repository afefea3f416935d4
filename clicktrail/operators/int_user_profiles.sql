-- Per-user profile of staged searches; username and country are the smallest non-NULL values.
SELECT userId AS user_id,
       min(username) AS username,
       min(country) AS country,
       CAST(count(DISTINCT visitorId) AS BIGINT) AS unique_visitors,
       CAST(count(*) AS BIGINT) AS total_searches,
       CAST(sum(numberOfResults) AS BIGINT) AS total_results_shown
FROM search_log
WHERE id IS NOT NULL AND datetime IS NOT NULL AND userId IS NOT NULL
GROUP BY userId
