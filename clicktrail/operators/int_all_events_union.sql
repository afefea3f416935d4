-- Visit timeline of staged events: sequence numbers and millisecond gaps per visit.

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
),
sequenced AS (
  SELECT *,
    CAST(row_number() OVER w AS BIGINT) AS sequence_number,
    lag(datetime) OVER w AS previous_time
  FROM events
  WINDOW w AS (PARTITION BY visit ORDER BY datetime ASC NULLS LAST, event_type ASC NULLS LAST,
                                           event_id ASC NULLS LAST, event_details ASC NULLS LAST)
)
SELECT visit AS visit_id, sequence_number, datetime, event_type, event_id, event_details,
       CAST(CASE WHEN sequence_number = 1 OR previous_time IS NULL THEN 0
                 ELSE (epoch_us(datetime) - epoch_us(previous_time)) // 1000 END AS BIGINT) AS time_diff_ms
FROM sequenced
