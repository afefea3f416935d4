-- Distinct visits with a click, neither NULL nor empty.
SELECT DISTINCT visitId FROM click_log
WHERE visitId IS NOT NULL AND visitId <> ''
ORDER BY visitId
