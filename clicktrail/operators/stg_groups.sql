-- Staged groups: every raw user-group row, projected.
SELECT searchId, groupName, datetime FROM search_groups
