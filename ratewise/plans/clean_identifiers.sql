-- Code, barcode and branch parameters reduced to ASCII digits; NULL gives ''.
SELECT request_id,
       regexp_replace(coalesce(code_raw, ''), '[^0-9]+', '', 'g') AS code_digits,
       regexp_replace(coalesce(barcode_raw, ''), '[^0-9]+', '', 'g') AS barcode_digits,
       regexp_replace(coalesce(branch_raw, ''), '[^0-9]+', '', 'g') AS branch_digits
FROM lookup_requests
