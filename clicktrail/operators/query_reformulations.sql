-- Searches without a click that are directly followed by another query in the same visit.
WITH searches AS (
  SELECT DISTINCT visitId, datetime, id,
         trim(regexp_replace(lower(queryExpression), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS query
  FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL AND visitId <> ''
),
clicked AS (
  SELECT DISTINCT searchId FROM click_log
  WHERE clickId IS NOT NULL AND datetime IS NOT NULL AND searchId IS NOT NULL
),
flagged AS (
  SELECT visitId, datetime, id, query, id IN (FROM clicked) AS is_clicked FROM searches WHERE query <> ''
),
pairs AS (
  SELECT query, is_clicked, lead(query) OVER visit AS next_query, lead(is_clicked) OVER visit AS next_is_clicked
  FROM flagged WINDOW visit AS (PARTITION BY visitId ORDER BY datetime, id, query)
)
SELECT query, next_query, count(*) AS times, count(*) FILTER (WHERE next_is_clicked) AS next_clicked
FROM pairs WHERE NOT is_clicked AND query <> next_query
GROUP BY query, next_query
