-- Per split test and version: click rate with its standard error, and mean reciprocal rank.
WITH searches AS (
  SELECT DISTINCT splitTestRunName AS split_test, splitTestRunVersion AS version, id
  FROM search_log
  WHERE id IS NOT NULL AND datetime IS NOT NULL
    AND splitTestRunName IS NOT NULL AND splitTestRunVersion IS NOT NULL
),
ranks AS (
  SELECT searchId, min(clickRank) FILTER (WHERE clickRank >= 1) AS best_rank
  FROM click_log WHERE clickId IS NOT NULL AND datetime IS NOT NULL AND searchId IS NOT NULL
  GROUP BY searchId
),
rates AS (
  SELECT split_test, version, count(*) AS searches, count(searchId) AS clicked_searches,
         count(searchId) / count(*) AS click_rate,
         sum(coalesce(1.0::DOUBLE / best_rank, 0)) / count(*) AS mean_reciprocal_rank
  FROM searches LEFT JOIN ranks ON id = searchId
  GROUP BY split_test, version
)
SELECT split_test, version, searches, clicked_searches, click_rate,
       sqrt(click_rate * (1 - click_rate) / searches) AS click_rate_error, mean_reciprocal_rank
FROM rates
