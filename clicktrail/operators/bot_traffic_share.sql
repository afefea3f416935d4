-- Events of the monitoring visit and of all other visits, per date and kind of event.
WITH events AS (
  SELECT datetime, 'search' AS event_type, visitId FROM search_log WHERE id IS NOT NULL
  UNION ALL SELECT datetime, 'click', visitId FROM click_log WHERE clickId IS NOT NULL
  UNION ALL SELECT datetime, 'custom_event', visitId FROM custom_event_log WHERE customEventId IS NOT NULL
)
SELECT CAST(datetime AS DATE) AS date, event_type,
       count(*) FILTER (WHERE visitId = '7d3f0a52-96c1-4b0e-8f5a-0c0ffee00001') AS bot_events,
       count(*) FILTER (WHERE visitId <> '7d3f0a52-96c1-4b0e-8f5a-0c0ffee00001') AS human_events,
       count(*) FILTER (WHERE visitId = '7d3f0a52-96c1-4b0e-8f5a-0c0ffee00001') / count(*) AS bot_share
FROM events WHERE datetime IS NOT NULL AND visitId IS NOT NULL
GROUP BY ALL
