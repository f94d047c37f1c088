-- Least barcode text per product.
SELECT company_id, product_id, min(barcode) AS barcode
FROM barcodes
WHERE company_id IS NOT NULL AND product_id IS NOT NULL AND barcode IS NOT NULL
GROUP BY company_id, product_id
