-- Events without a user, with the user last known for their visitor (the smallest of several).
WITH events AS (
  SELECT 'search' AS event_type, id AS event_id, datetime, visitorId AS visitor_id, nullif(userId, '') AS known
  FROM search_log
  UNION ALL SELECT 'click', clickId, datetime, visitorId, nullif(userId, '') FROM click_log
  UNION ALL SELECT 'custom_event', customEventId, datetime, visitorId, nullif(userId, '') FROM custom_event_log
),
staged AS (SELECT * FROM events WHERE event_id IS NOT NULL AND datetime IS NOT NULL),
moments AS (
  SELECT visitor_id AS seen_visitor, datetime AS seen_at, min(known) AS user_id FROM staged
  WHERE known IS NOT NULL AND visitor_id <> '' GROUP BY ALL
)
SELECT event_type, event_id, datetime, visitor_id, user_id
FROM (SELECT * FROM staged WHERE known IS NULL) ASOF LEFT JOIN moments
  ON visitor_id = seen_visitor AND datetime >= seen_at
