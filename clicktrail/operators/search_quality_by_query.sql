-- Per query: distinct searches, clicked ones, click rate and mean reciprocal rank of the best click.
WITH searches AS (
  SELECT DISTINCT trim(regexp_replace(lower(queryExpression), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS query, id
  FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL
),
ranks AS (
  SELECT searchId, min(clickRank) FILTER (WHERE clickRank >= 1) AS best_rank
  FROM click_log WHERE clickId IS NOT NULL AND datetime IS NOT NULL AND searchId IS NOT NULL
  GROUP BY searchId
)
SELECT query, count(*) AS searches, count(searchId) AS clicked_searches,
       count(searchId) / count(*) AS click_rate,
       sum(coalesce(1.0::DOUBLE / best_rank, 0)) / count(*) AS mean_reciprocal_rank
FROM searches LEFT JOIN ranks ON id = searchId
WHERE query <> ''
GROUP BY query
