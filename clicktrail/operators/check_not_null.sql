-- Staged clicks whose searchId is NULL.
SELECT
  clickId,
  searchId,
  datetime,
  userAgent,
  isInternal,
  operatingSystemWithVersion,
  country,
  city,
  language,
  browserWithVersion,
  username,
  clickRank,
  splitTestRunVersion,
  anonymous,
  documentAuthor,
  browser,
  systemUriHash,
  documentUrl,
  rankingModifier,
  documentCategory,
  userId,
  originContext,
  originLevel3,
  causeV2,
  queryPipeline,
  deviceCategory,
  originLevel2,
  originLevel1,
  sourceName,
  region,
  splitTestRunName,
  clickOriginLevel2,
  clickOriginLevel1,
  collectionName,
  visitorId,
  mobile,
  documentTitle,
  visitId,
  clickCause,
  CASE WHEN customDatas IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(customDatas) THEN customDatas END) = 'OBJECT' THEN customDatas END, '$.c_author'), '') END AS c_author,
  CASE WHEN customDatas IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(customDatas) THEN customDatas END) = 'OBJECT' THEN customDatas END, '$.c_product'), '') END AS c_product,
  CASE WHEN customDatas IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(customDatas) THEN customDatas END) = 'OBJECT' THEN customDatas END, '$.c_jsuiversion'), '') END AS c_jsuiversion,
  CASE WHEN customDatas IS NULL THEN NULL ELSE coalesce(json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(customDatas) THEN customDatas END) = 'OBJECT' THEN customDatas END, '$.c_customvalue'), '') END AS c_customvalue
FROM click_log
WHERE clickId IS NOT NULL AND datetime IS NOT NULL AND searchId IS NULL
