-- Rows kept and dropped by staging, per raw event log.
SELECT 'search_log' AS source,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND datetime IS NOT NULL) AS BIGINT) AS kept,
       CAST(count(*) FILTER (WHERE id IS NULL OR datetime IS NULL) AS BIGINT) AS dropped
FROM search_log
UNION ALL
SELECT 'click_log',
       CAST(count(*) FILTER (WHERE clickId IS NOT NULL AND datetime IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE clickId IS NULL OR datetime IS NULL) AS BIGINT)
FROM click_log
UNION ALL
SELECT 'custom_event_log',
       CAST(count(*) FILTER (WHERE customEventId IS NOT NULL AND datetime IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE customEventId IS NULL OR datetime IS NULL) AS BIGINT)
FROM custom_event_log
