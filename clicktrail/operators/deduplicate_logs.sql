-- One row per event id of each log: latest time, raw rows and distinct raw rows.
SELECT 'search_log' AS source, id AS event_id, max(datetime) AS datetime,
       count(*) AS copies, count(DISTINCT search_log) AS versions
FROM search_log WHERE id IS NOT NULL GROUP BY id
UNION ALL
SELECT 'click_log' AS source, clickId AS event_id, max(datetime) AS datetime,
       count(*) AS copies, count(DISTINCT click_log) AS versions
FROM click_log WHERE clickId IS NOT NULL GROUP BY clickId
UNION ALL
SELECT 'custom_event_log' AS source, customEventId AS event_id, max(datetime) AS datetime,
       count(*) AS copies, count(DISTINCT custom_event_log) AS versions
FROM custom_event_log WHERE customEventId IS NOT NULL GROUP BY customEventId
