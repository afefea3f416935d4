-- Ten most clicked (URL, title, source) groups by dense rank, with mean click rank.
WITH grouped AS (
  SELECT documentUrl, documentTitle, sourceName,
         CAST(count(*) AS BIGINT) AS total_clicks,
         round_even(avg(clickRank) * 100, 0) / 100 AS average_click_rank
  FROM click_log
  WHERE documentUrl IS NOT NULL AND clickRank IS NOT NULL
  GROUP BY documentUrl, documentTitle, sourceName
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY total_clicks DESC) AS BIGINT) AS rnk FROM grouped
)
SELECT * FROM ranked WHERE rnk <= 10
ORDER BY total_clicks DESC, documentUrl
