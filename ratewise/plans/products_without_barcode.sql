-- Sellable products without any non-NULL barcode, with their listing branch count.
WITH sellable AS (
    SELECT DISTINCT company_id, product_id FROM products
    WHERE status IN (0, 2) AND company_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT s.company_id, s.product_id,
       (SELECT count(DISTINCT a.branch_id) FROM assortment a
        WHERE a.company_id = s.company_id AND a.product_id = s.product_id) AS listed_branches
FROM sellable s
WHERE NOT EXISTS (SELECT 1 FROM barcodes b WHERE b.company_id = s.company_id AND b.product_id = s.product_id
                  AND b.barcode IS NOT NULL)
