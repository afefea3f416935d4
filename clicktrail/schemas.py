"""Schemas of the five raw search-analytics logs.

Each schema lists the columns in the order the logs are exported in.  Staging selects
these names explicitly, so extra columns in an export are ignored and a missing
column fails the job at analysis time instead of producing silently wrong tables.
Every column is nullable: no key is enforced by the exports.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# search_log: one row per search request, 42 columns.
SEARCHES_DDL = (
    "id string, datetime timestamp_ntz, userAgent string, searchIsContextual string, "
    "isInternal string, actionCause string, operatingSystemWithVersion string, "
    "country string, city string, batchId string, language string, "
    "browserWithVersion string, username string, numberOfResults bigint, "
    "splitTestRunVersion string, anonymous string, browser string, responseTimeMs bigint, "
    "searchCustomData string, searchOriginLevel1 string, searchOriginLevel2 string, "
    "withResults string, userId string, originContext string, originLevel3 string, "
    "causeV2 string, queryPipeline string, deviceCategory string, originLevel2 string, "
    "originLevel1 string, region string, splitTestRunName string, "
    "advancedQueryExpression string, customDatas string, visitorId string, "
    "queryExpression string, withClicks string, mobile string, visitId string, "
    "c_jsuiversion string, c_product string, c_facetvalue string"
)

# click_log: one row per result click, 41 columns.
CLICKS_DDL = (
    "clickId string, searchId string, datetime timestamp_ntz, userAgent string, "
    "isInternal string, operatingSystemWithVersion string, country string, city string, "
    "language string, browserWithVersion string, username string, clickRank bigint, "
    "splitTestRunVersion string, anonymous string, documentAuthor string, browser string, "
    "systemUriHash string, documentUrl string, rankingModifier string, "
    "documentCategory string, userId string, originContext string, originLevel3 string, "
    "causeV2 string, queryPipeline string, deviceCategory string, originLevel2 string, "
    "originLevel1 string, sourceName string, region string, splitTestRunName string, "
    "clickOriginLevel2 string, clickOriginLevel1 string, customDatas string, "
    "collectionName string, visitorId string, clickCustomData string, mobile string, "
    "documentTitle string, visitId string, clickCause string"
)

# custom_event_log: one row per custom UI event, 38 columns.
CUSTOM_EVENTS_DDL = (
    "customEventId string, lastSearchId string, datetime timestamp_ntz, userAgent string, "
    "isInternal string, operatingSystemWithVersion string, country string, city string, "
    "language string, browserWithVersion string, userName string, "
    "splitTestRunVersion string, anonymous string, browser string, userId string, "
    "originContext string, originLevel3 string, deviceCategory string, "
    "originLevel2 string, originLevel1 string, region string, splitTestRunName string, "
    "eventValue string, customDatas string, customEventCustomData string, "
    "eventType string, visitorId string, customEventOriginLevel1 string, "
    "customEventOriginLevel2 string, mobile string, visitId string, "
    "c_loading_time bigint, c_pagelanguage string, c_card_type string, "
    "c_browser_time bigint, c_pageaudience string, c_workgroup string, "
    "c_jsuiversion string"
)

# search_keywords and search_groups: rows attached to a search.
KEYWORDS_DDL = "searchId string, keyword string, datetime timestamp_ntz"
GROUPS_DDL = "searchId string, groupName string, datetime timestamp_ntz"

# landing_objects: CSV exports as they sit in the object store.
LANDING_OBJECTS_DDL = (
    "object_key string, last_modified timestamp_ntz, size_bytes bigint, body string"
)

LOG_DDL: dict[str, str] = {
    "search_log": SEARCHES_DDL,
    "click_log": CLICKS_DDL,
    "custom_event_log": CUSTOM_EVENTS_DDL,
    "search_keywords": KEYWORDS_DDL,
    "search_groups": GROUPS_DDL,
    "landing_objects": LANDING_OBJECTS_DDL,
}


def schema(table: str) -> StructType:
    """The ``StructType`` of a raw table (needs an active session to parse the DDL)."""
    return StructType.fromDDL(LOG_DDL[table])


def column_names(table: str) -> list[str]:
    """Column names of a raw table, in export order."""
    return [field.strip().split(" ")[0] for field in LOG_DDL[table].split(",")]
