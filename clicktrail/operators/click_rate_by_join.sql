-- Daily share of distinct (id, datetime) searches since 2025-04-21 00:00 that some click refers to.
WITH pairs AS (
  SELECT DISTINCT id, datetime FROM search_log
  WHERE datetime >= TIMESTAMP '2025-04-28 00:00:00' - INTERVAL 7 DAY
),
clicked_ids AS (SELECT DISTINCT searchId FROM click_log WHERE clickId IS NOT NULL AND searchId IS NOT NULL),
rows AS (
  SELECT p.datetime, c.searchId IS NOT NULL AS clicked
  FROM pairs p LEFT JOIN clicked_ids c ON p.id = c.searchId
),
daily AS (
  SELECT CAST(datetime AS DATE) AS search_date,
         CAST(count(*) AS BIGINT) AS total_searches,
         CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS searches_with_clicks
  FROM rows GROUP BY 1
)
SELECT search_date, total_searches, searches_with_clicks,
       round_even(100.0::DOUBLE * searches_with_clicks / total_searches * 100, 0) / 100
         AS percentage_with_clicks,
       round_even(100.0::DOUBLE * sum(searches_with_clicks) OVER () / sum(total_searches) OVER () * 100, 0) / 100
         AS overall_percentage_with_clicks
FROM daily
ORDER BY search_date
