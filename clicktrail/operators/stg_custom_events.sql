-- Staged custom events: rows with an id and a time, plus two JSON payload values.
SELECT
  customEventId,
  lastSearchId,
  datetime,
  userAgent,
  isInternal,
  operatingSystemWithVersion,
  country,
  city,
  language,
  browserWithVersion,
  userName,
  splitTestRunVersion,
  anonymous,
  browser,
  userId,
  originContext,
  originLevel3,
  deviceCategory,
  originLevel2,
  originLevel1,
  region,
  splitTestRunName,
  eventValue,
  customDatas,
  customEventCustomData,
  eventType,
  visitorId,
  customEventOriginLevel1,
  customEventOriginLevel2,
  mobile,
  visitId,
  c_loading_time,
  c_pagelanguage,
  c_card_type,
  c_browser_time,
  c_pageaudience,
  c_workgroup,
  c_jsuiversion,
  CASE WHEN customDatas IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(customDatas) THEN customDatas END) = 'OBJECT' THEN customDatas END, '$.c_impressions'), '') END AS c_impressions,
  CASE WHEN customEventCustomData IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(customEventCustomData) THEN customEventCustomData END) = 'OBJECT' THEN customEventCustomData END, '$.c_query'), '') END AS c_query
FROM custom_event_log
WHERE customEventId IS NOT NULL AND datetime IS NOT NULL
