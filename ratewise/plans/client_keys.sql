-- The client a lookup counts against: first forwarded hop trimmed, else the peer, else 'unknown'.
SELECT request_id,
       CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> ''
            THEN regexp_replace(split_part(forwarded_for, ',', 1),
                                '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')
            WHEN remote_addr IS NULL OR remote_addr = '' THEN 'unknown'
            ELSE remote_addr END AS client_key
FROM lookup_requests
