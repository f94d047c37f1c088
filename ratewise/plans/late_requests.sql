-- Requests more than an hour behind the largest ts_us of their client's earlier-arriving requests.
WITH r AS (
    SELECT DISTINCT request_id, ts_us,
           CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
                THEN regexp_replace(split_part(forwarded_for, ',', 1),
                                    '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')
                WHEN remote_addr IS NULL OR remote_addr = '' THEN 'unknown'
                ELSE remote_addr END AS client_key
    FROM lookup_requests
),
s AS (
    SELECT *, max(ts_us) OVER (PARTITION BY client_key ORDER BY request_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max_us
    FROM r
)
SELECT request_id, client_key, ts_us, seen_max_us, seen_max_us - ts_us AS lateness_us
FROM s WHERE ts_us < seen_max_us - 3600000000
