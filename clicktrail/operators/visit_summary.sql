-- Per-visit event counts, first and last time and duration of the staged timeline.

WITH events AS (
  SELECT visitId AS visit, datetime, 'search' AS event_type, id AS event_id,
         queryExpression AS event_details
  FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL AND visitId IS NOT NULL
  UNION ALL
  SELECT visitId, datetime, 'click', clickId,
         'Clicked: ' || coalesce(documentTitle, documentUrl)
  FROM click_log WHERE clickId IS NOT NULL AND datetime IS NOT NULL AND visitId IS NOT NULL
  UNION ALL
  SELECT visitId, datetime, 'custom_event', customEventId,
         eventType || ': ' || coalesce(eventValue, '')
  FROM custom_event_log
  WHERE customEventId IS NOT NULL AND datetime IS NOT NULL AND visitId IS NOT NULL
)
SELECT visit AS visit_id,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE event_type = 'search') AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
       CAST(count(*) FILTER (WHERE event_type = 'custom_event') AS BIGINT) AS custom_events,
       min(datetime) AS first_event,
       max(datetime) AS last_event,
       CAST((epoch_us(max(datetime)) - epoch_us(min(datetime))) // 1000 AS BIGINT) AS duration_ms
FROM events
GROUP BY visit
