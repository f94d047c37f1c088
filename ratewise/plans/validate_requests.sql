-- Mode, typed key and status of each distinct request.
WITH r AS (SELECT DISTINCT * FROM lookup_requests),
m AS (
    SELECT *,
           CASE WHEN regexp_matches(coalesce(code_raw, ''), '[0-9]') THEN 'code'
                WHEN regexp_matches(coalesce(barcode_raw, ''), '[0-9]') THEN 'barcode' ELSE 'none' END AS mode
    FROM r
)
SELECT request_id, mode,
       CASE WHEN mode = 'code' THEN TRY_CAST(regexp_replace(code_raw, '[^0-9]+', '', 'g') AS BIGINT) END AS code,
       CASE WHEN mode = 'barcode' THEN regexp_replace(barcode_raw, '[^0-9]+', '', 'g') END AS barcode,
       CASE WHEN mode = 'none' THEN 'no_key'
            WHEN roles_raw IS NOT NULL AND roles_raw <> '' AND NOT regexp_matches(roles_raw, '[0-9]') THEN 'invalid'
            ELSE 'ok' END AS status
FROM m
