-- Top-level keys of the six JSON payload columns: rows with the key, with a non-null value,
-- and the column's object count.
WITH payloads AS (
  SELECT 'search_log' AS source_table, 'searchCustomData' AS payload_column, searchCustomData AS p FROM search_log
  UNION ALL SELECT 'search_log', 'customDatas', customDatas FROM search_log
  UNION ALL SELECT 'click_log', 'customDatas', customDatas FROM click_log
  UNION ALL SELECT 'click_log', 'clickCustomData', clickCustomData FROM click_log
  UNION ALL SELECT 'custom_event_log', 'customDatas', customDatas FROM custom_event_log
  UNION ALL SELECT 'custom_event_log', 'customEventCustomData', customEventCustomData FROM custom_event_log
),
objects AS (
  SELECT source_table, payload_column, p FROM payloads
  WHERE json_type(CASE WHEN json_valid(p) THEN p END) = 'OBJECT'
),
object_counts AS (
  SELECT source_table, payload_column, CAST(count(*) AS BIGINT) AS object_rows
  FROM objects GROUP BY ALL
),
keys AS (
  SELECT source_table, payload_column, p, unnest(list_distinct(json_keys(p))) AS json_key FROM objects
)
SELECT k.source_table, k.payload_column, k.json_key,
       CAST(count(*) AS BIGINT) AS rows_with_key,
       CAST(count(*) FILTER (WHERE json_type(json_extract(k.p, '$."' || k.json_key || '"')) <> 'NULL') AS BIGINT)
         AS rows_with_value,
       any_value(o.object_rows) AS object_rows
FROM keys k JOIN object_counts o USING (source_table, payload_column)
GROUP BY k.source_table, k.payload_column, k.json_key
