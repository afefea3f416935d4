-- Queries without results per week: the ten highest ranks by distinct searches, ties kept.
WITH searches AS (
  SELECT CAST(date_trunc('week', datetime) AS DATE) AS week, id,
         trim(regexp_replace(lower(queryExpression), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS query
  FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL AND numberOfResults = 0
),
counts AS (
  SELECT week, query, count(DISTINCT id) AS searches FROM searches WHERE query <> '' GROUP BY week, query
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY week ORDER BY searches DESC) AS rnk FROM counts
)
SELECT * FROM ranked WHERE rnk <= 10
