-- Each request once (copies are identical).
SELECT DISTINCT * FROM lookup_requests
