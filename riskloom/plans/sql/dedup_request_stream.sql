-- One row per distinct scoring request (copies are identical).
SELECT DISTINCT * FROM score_requests
