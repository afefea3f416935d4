-- Top users by distinct searches among those who clicked a result from a 'Confluence...' source.
WITH qualified AS (
  SELECT DISTINCT s.userId
  FROM search_log s JOIN click_log c ON s.id = c.searchId
  WHERE starts_with(c.sourceName, 'Confluence') AND s.userId IS NOT NULL AND s.userId <> ''
),
counts AS (
  SELECT userId, CAST(count(DISTINCT id) AS BIGINT) AS total_searches
  FROM search_log WHERE userId IN (SELECT userId FROM qualified)
  GROUP BY userId
),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY total_searches DESC) AS BIGINT) AS rnk FROM counts
)
SELECT userId, total_searches, rnk FROM ranked WHERE rnk <= 10
ORDER BY total_searches DESC, userId
