-- Stored barcodes a scanner can never match or that fail the GS1 check digit.
WITH checked AS (
    SELECT company_id, product_id, barcode,
           CASE WHEN barcode IS NULL THEN 'null'
                WHEN regexp_matches(barcode, '[^0-9]') THEN 'non_digit'
                WHEN length(barcode) NOT IN (8, 12, 13, 14) THEN 'bad_length'
                WHEN CAST(right(barcode, 1) AS INTEGER) <> (10 - list_sum(list_transform(
                         generate_series(1, length(barcode) - 1),
                         lambda i: CAST(substr(barcode, length(barcode) - i, 1) AS INTEGER)
                                   * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)) % 10) % 10
                THEN 'bad_check' END AS issue
    FROM barcodes
)
SELECT * FROM checked WHERE issue IS NOT NULL
