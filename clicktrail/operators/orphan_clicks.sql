-- Staged clicks whose search is missing, with the reason.
WITH c AS (SELECT * FROM click_log WHERE clickId IS NOT NULL AND datetime IS NOT NULL),
s AS (SELECT DISTINCT id FROM search_log WHERE id IS NOT NULL AND datetime IS NOT NULL)
SELECT clickId, searchId, datetime, visitId, 'no_search_id' AS reason FROM c WHERE searchId IS NULL
UNION ALL
SELECT clickId, searchId, datetime, visitId, 'unknown_search' FROM c
WHERE searchId IS NOT NULL AND searchId NOT IN (SELECT id FROM s)
