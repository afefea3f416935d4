-- Per exact keyword value: occurrences and first and last time seen.
SELECT keyword, CAST(count(*) AS BIGINT) AS total_occurrences,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM search_keywords
GROUP BY keyword
