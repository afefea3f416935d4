-- Staged searches: rows with an id and a time, plus two JSON payload values.
SELECT
  id,
  datetime,
  userAgent,
  searchIsContextual,
  isInternal,
  actionCause,
  operatingSystemWithVersion,
  country,
  city,
  batchId,
  language,
  browserWithVersion,
  username,
  numberOfResults,
  splitTestRunVersion,
  anonymous,
  browser,
  responseTimeMs,
  searchCustomData,
  searchOriginLevel1,
  searchOriginLevel2,
  withResults,
  userId,
  originContext,
  originLevel3,
  causeV2,
  queryPipeline,
  deviceCategory,
  originLevel2,
  originLevel1,
  region,
  splitTestRunName,
  advancedQueryExpression,
  customDatas,
  visitorId,
  queryExpression,
  withClicks,
  mobile,
  visitId,
  c_jsuiversion,
  c_product,
  c_facetvalue,
  CASE WHEN searchCustomData IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(searchCustomData) THEN searchCustomData END) = 'OBJECT' THEN searchCustomData END, '$.c_ipaddress'), '') END AS c_ipaddress,
  CASE WHEN customDatas IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(customDatas) THEN customDatas END) = 'OBJECT' THEN customDatas END, '$.c_product'), '') END AS c_product_json
FROM search_log
WHERE id IS NOT NULL AND datetime IS NOT NULL
