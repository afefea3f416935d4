-- Event types of the timeline outside search, click and custom_event.
WITH events AS (
  SELECT 'search' AS event_type FROM search_log
  WHERE id IS NOT NULL AND datetime IS NOT NULL AND visitId IS NOT NULL
  UNION ALL
  SELECT 'click' FROM click_log
  WHERE clickId IS NOT NULL AND datetime IS NOT NULL AND visitId IS NOT NULL
  UNION ALL
  SELECT 'custom_event' FROM custom_event_log
  WHERE customEventId IS NOT NULL AND datetime IS NOT NULL AND visitId IS NOT NULL
)
SELECT event_type AS value, CAST(count(*) AS BIGINT) AS n
FROM events
WHERE event_type NOT IN ('search', 'click', 'custom_event')
GROUP BY event_type
