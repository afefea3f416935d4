-- Each staged search with each of its keywords and each of its groups.
WITH s AS (SELECT * FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL)
SELECT s.id AS search_id, s.datetime, s.userId AS user_id, s.visitorId AS visitor_id,
       s.city, s.country, s.language, s.browser,
       s.operatingSystemWithVersion AS operating_system_with_version,
       s.deviceCategory AS device_category, s.originLevel1 AS origin_level1,
       s.originLevel2 AS origin_level2, s.queryPipeline AS query_pipeline,
       s.numberOfResults AS number_of_results, s.responseTimeMs AS response_time_ms,
       k.keyword, g.groupName AS group_name
FROM s
LEFT JOIN search_keywords k ON s.id = k.searchId
LEFT JOIN search_groups g ON s.id = g.searchId
