-- Barcodes carried by two or more distinct (company, product) pairs.
WITH pairs AS (
    SELECT DISTINCT barcode, company_id, product_id FROM barcodes
    WHERE barcode IS NOT NULL AND company_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT barcode, count(*) AS products,
       list_sort(list(DISTINCT product_id)) AS product_ids,
       list_sort(list(DISTINCT company_id)) AS companies
FROM pairs GROUP BY barcode HAVING count(*) >= 2
