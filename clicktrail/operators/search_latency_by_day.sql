-- Response times per date and query pipeline; each percentile is the value at its rounded-up rank.
WITH searches AS (
  SELECT CAST(datetime AS DATE) AS date, queryPipeline AS query_pipeline,
         CASE WHEN responseTimeMs >= 0 THEN responseTimeMs END AS ms
  FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, query_pipeline ORDER BY ms NULLS LAST) AS place,
         count(ms) OVER (PARTITION BY date, query_pipeline) AS measured
  FROM searches
)
SELECT date, query_pipeline, count(*) AS searches, max(measured) AS measured,
       max(ms) FILTER (WHERE place = (measured * 50 + 99) // 100) AS p50_ms,
       max(ms) FILTER (WHERE place = (measured * 95 + 99) // 100) AS p95_ms,
       max(ms) FILTER (WHERE place = (measured * 99 + 99) // 100) AS p99_ms
FROM ranked
GROUP BY date, query_pipeline
