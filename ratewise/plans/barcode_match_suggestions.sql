-- Searched barcodes that nothing carries, against all stored barcodes: the same
-- number, or one digit off.
WITH parsed AS (
    SELECT request_id, regexp_replace(coalesce(code_raw, ''), '[^0-9]', '', 'g') AS code,
           regexp_replace(coalesce(barcode_raw, ''), '[^0-9]', '', 'g') AS search_key
    FROM lookup_requests
),
searches AS (
    SELECT search_key, ltrim(search_key, '0') AS number, count(DISTINCT request_id) AS requests
    FROM parsed
    WHERE code = '' AND search_key <> '' AND search_key NOT IN (SELECT barcode FROM barcodes WHERE barcode IS NOT NULL)
    GROUP BY search_key
),
stored AS (
    SELECT DISTINCT barcode, ltrim(regexp_replace(barcode, '[^0-9]', '', 'g'), '0') AS number
    FROM barcodes WHERE regexp_matches(barcode, '[0-9]')
)
SELECT search_key, barcode, CASE WHEN s.number = b.number THEN 'same_number' ELSE 'one_digit' END AS reason, requests
FROM searches s JOIN stored b ON length(s.number) = length(b.number)
WHERE s.number = b.number OR (s.number <> '' AND hamming(s.number, b.number) = 1)
