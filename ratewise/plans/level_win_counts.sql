-- Cells decided per level, with NULL, zero and total winning rates (ties settled as in the matrix).
WITH sellable AS (
    SELECT company_id, product_id, description, manufacturer_id FROM products
    WHERE status IN (0, 2) AND company_id IS NOT NULL AND product_id IS NOT NULL
),
min_barcode AS (
    SELECT company_id, product_id, min(barcode) AS barcode FROM barcodes
    WHERE company_id IS NOT NULL AND product_id IS NOT NULL AND barcode IS NOT NULL
    GROUP BY company_id, product_id
),
listing AS (
    SELECT DISTINCT a.company_id, a.branch_id, p.product_id, p.description, p.manufacturer_id,
           t.family_id, t.brand_id, t.category_id, t.line_id, n.manufacturer, n.family, n.category, n.line, b.barcode
    FROM assortment a
    JOIN sellable p ON p.company_id = a.company_id AND p.product_id = a.product_id
    LEFT JOIN product_tree t ON t.company_id = p.company_id AND t.product_id = p.product_id
    LEFT JOIN product_names n ON n.company_id = p.company_id AND n.product_id = p.product_id
    LEFT JOIN min_barcode b ON b.company_id = p.company_id AND b.product_id = p.product_id
    WHERE a.branch_id IS NOT NULL
),
listing_keys AS (
    SELECT *, 1 AS priority, product_id AS match_id FROM listing
    UNION ALL SELECT *, 2, family_id FROM listing
    UNION ALL SELECT *, 3, brand_id FROM listing
    UNION ALL SELECT *, 4, manufacturer_id FROM listing
    UNION ALL SELECT *, 5, category_id FROM listing
    UNION ALL SELECT *, 6, line_id FROM listing
    UNION ALL SELECT *, 7, CAST(branch_id AS BIGINT) FROM listing
),
role_plan AS (
    SELECT DISTINCT company_id, role_id, plan_id FROM role_plans
    WHERE group_id = 1 AND company_id IS NOT NULL AND role_id IS NOT NULL AND plan_id IS NOT NULL
),
ranked AS (
    SELECT k.branch_id, g.role_id, k.product_id, k.priority, r.rate,
           row_number() OVER (PARTITION BY k.branch_id, g.role_id, k.product_id
               ORDER BY k.priority, k.company_id, g.plan_id, r.rate NULLS LAST, k.description NULLS LAST,
                        k.barcode NULLS LAST, k.manufacturer NULLS LAST, k.family NULLS LAST,
                        k.category NULLS LAST, k.line NULLS LAST) AS rn
    FROM listing_keys k
    JOIN role_plan g ON g.company_id = k.company_id
    JOIN commission_rules r ON r.company_id = k.company_id AND r.plan_id = g.plan_id
     AND r.priority = k.priority AND r.match_id = k.match_id
)
SELECT CASE priority WHEN 1 THEN 'PRODUTO' WHEN 2 THEN 'FAMILIA' WHEN 3 THEN 'MARCA' WHEN 4 THEN 'FABRICANTE'
            WHEN 5 THEN 'CATEGORIA' WHEN 6 THEN 'LINHA' WHEN 7 THEN 'FILIAL' END AS level,
       count(*) AS cells,
       count(*) FILTER (WHERE rate IS NULL) AS null_rate_cells,
       count(*) FILTER (WHERE rate = 0) AS zero_rate_cells,
       CAST(sum(rate) AS DECIMAL(38, 4)) AS rate_sum
FROM ranked WHERE rn = 1 GROUP BY priority
