-- Staged click ids that occur in more than one row.
SELECT clickId AS value, CAST(count(*) AS BIGINT) AS n
FROM click_log
WHERE clickId IS NOT NULL AND datetime IS NOT NULL
GROUP BY clickId
HAVING count(*) > 1
