-- Staged keywords: every raw keyword row, projected.
SELECT searchId, keyword, datetime FROM search_keywords
