-- Daily distinct users, searches, clicks and clicking visitors, by search date.
WITH s AS (SELECT * FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL),
c AS (SELECT * FROM click_log WHERE clickId IS NOT NULL AND datetime IS NOT NULL),
p AS (SELECT userId AS user_id, min(username) AS username FROM s WHERE userId IS NOT NULL GROUP BY userId),
fact AS (
  SELECT s.id AS search_id, s.datetime, s.userId AS user_id, p.username,
         s.city, s.country, s.language, s.browser, s.deviceCategory AS device_category,
         s.queryPipeline AS query_pipeline, s.numberOfResults AS number_of_results,
         s.responseTimeMs AS response_time_ms, k.keyword, g.groupName AS group_name,
         c.clickId AS click_id, c.documentTitle AS document_title, c.clickRank AS click_rank,
         c.clickCause AS click_cause, c.visitorId AS visitor_id
  FROM s
  LEFT JOIN search_keywords k ON s.id = k.searchId
  LEFT JOIN search_groups g ON s.id = g.searchId
  LEFT JOIN c ON s.id = c.searchId
  LEFT JOIN p ON s.userId = p.user_id
)
SELECT CAST(datetime AS DATE) AS date,
       CAST(count(DISTINCT user_id) AS BIGINT) AS daily_active_users,
       CAST(count(DISTINCT search_id) AS BIGINT) AS total_searches,
       CAST(count(DISTINCT click_id) AS BIGINT) AS total_clicks,
       CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors
FROM fact
GROUP BY 1
ORDER BY 1
