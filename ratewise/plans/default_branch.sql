-- Branch parameter as INT; no digits gives branch 1, digits too large give NULL.
SELECT request_id,
       CASE WHEN regexp_replace(coalesce(branch_raw, ''), '[^0-9]+', '', 'g') = '' THEN 1
            ELSE TRY_CAST(regexp_replace(branch_raw, '[^0-9]+', '', 'g') AS INTEGER) END AS branch_id
FROM lookup_requests
