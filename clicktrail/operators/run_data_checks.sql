-- The 17 declared column rules evaluated on models built from the raw logs.
WITH s AS (SELECT * FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL),
c AS (SELECT * FROM click_log WHERE clickId IS NOT NULL AND datetime IS NOT NULL),
e AS (SELECT * FROM custom_event_log WHERE customEventId IS NOT NULL AND datetime IS NOT NULL),
p AS (SELECT userId AS user_id, min(username) AS username FROM s WHERE userId IS NOT NULL GROUP BY userId),
fact AS (
  SELECT s.id AS search_id, s.datetime, s.userId AS user_id, c.clickId AS click_id
  FROM s
  LEFT JOIN search_keywords k ON s.id = k.searchId
  LEFT JOIN search_groups g ON s.id = g.searchId
  LEFT JOIN c ON s.id = c.searchId
),
engagement AS (SELECT user_id FROM fact GROUP BY user_id),
daily AS (SELECT CAST(datetime AS DATE) AS date FROM fact GROUP BY 1),
keywords_summary AS (SELECT keyword FROM search_keywords GROUP BY keyword),
timeline AS (
  SELECT visitId AS visit_id, id AS event_id, 'search' AS event_type FROM s WHERE visitId IS NOT NULL
  UNION ALL SELECT visitId, clickId, 'click' FROM c WHERE visitId IS NOT NULL
  UNION ALL SELECT visitId, customEventId, 'custom_event' FROM e WHERE visitId IS NOT NULL
),
report AS (
  SELECT 'stg_clicks' AS model, 'clickId' AS "column", 'not_null' AS rule,
         (SELECT count(*) FROM c WHERE clickId IS NULL) AS failures
  UNION ALL SELECT 'stg_clicks', 'clickId', 'unique',
         (SELECT count(*) FROM (SELECT clickId FROM c WHERE clickId IS NOT NULL GROUP BY clickId HAVING count(*) > 1))
  UNION ALL SELECT 'stg_clicks', 'searchId', 'not_null', (SELECT count(*) FROM c WHERE searchId IS NULL)
  UNION ALL SELECT 'stg_searches', 'id', 'not_null', (SELECT count(*) FROM s WHERE id IS NULL)
  UNION ALL SELECT 'stg_keywords', 'searchId', 'not_null', (SELECT count(*) FROM search_keywords WHERE searchId IS NULL)
  UNION ALL SELECT 'stg_keywords', 'keyword', 'not_null', (SELECT count(*) FROM search_keywords WHERE keyword IS NULL)
  UNION ALL SELECT 'stg_custom_events', 'customEventId', 'not_null', (SELECT count(*) FROM e WHERE customEventId IS NULL)
  UNION ALL SELECT 'stg_custom_events', 'customEventId', 'unique',
         (SELECT count(*) FROM (SELECT customEventId FROM e GROUP BY customEventId HAVING count(*) > 1))
  UNION ALL SELECT 'mart_keywords_summary', 'keyword', 'not_null', (SELECT count(*) FROM keywords_summary WHERE keyword IS NULL)
  UNION ALL SELECT 'mart_user_engagement', 'user_id', 'not_null', (SELECT count(*) FROM engagement WHERE user_id IS NULL)
  UNION ALL SELECT 'mart_user_engagement', 'user_id', 'unique', 0
  UNION ALL SELECT 'mart_search_activity', 'search_id', 'not_null', (SELECT count(*) FROM fact WHERE search_id IS NULL)
  UNION ALL SELECT 'mart_search_activity', 'user_id', 'not_null', (SELECT count(*) FROM fact WHERE user_id IS NULL)
  UNION ALL SELECT 'mart_all_events', 'visit_id', 'not_null', (SELECT count(*) FROM timeline WHERE visit_id IS NULL)
  UNION ALL SELECT 'mart_all_events', 'event_id', 'not_null', (SELECT count(*) FROM timeline WHERE event_id IS NULL)
  UNION ALL SELECT 'mart_all_events', 'event_type', 'accepted_values',
         (SELECT count(DISTINCT event_type) FROM timeline WHERE event_type NOT IN ('search', 'click', 'custom_event'))
  UNION ALL SELECT 'mart_daily_traffic', 'date', 'not_null', (SELECT count(*) FROM daily WHERE date IS NULL)
)
SELECT model, "column", rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM report
