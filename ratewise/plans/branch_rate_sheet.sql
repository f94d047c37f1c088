-- The default sheet: branch 1, roles 1, 5, 7, 22, 23, 28, 31, 32, ordered by role then product.
WITH matrix AS (
    WITH sellable AS (
        SELECT company_id, product_id, description, manufacturer_id
        FROM products
        WHERE status IN (0, 2) AND company_id IS NOT NULL AND product_id IS NOT NULL
    ),
    min_barcode AS (
        SELECT company_id, product_id, min(barcode) AS barcode
        FROM barcodes
        WHERE company_id IS NOT NULL AND product_id IS NOT NULL AND barcode IS NOT NULL
        GROUP BY company_id, product_id
    ),
    listing AS (
        SELECT DISTINCT a.company_id, a.branch_id, p.product_id, p.description, p.manufacturer_id,
               t.family_id, t.brand_id, t.category_id, t.line_id,
               n.manufacturer, CAST(NULL AS VARCHAR) AS brand, n.family, n.category, n.line,
               b.barcode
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
        SELECT DISTINCT company_id, role_id, plan_id
        FROM role_plans
        WHERE group_id = 1 AND company_id IS NOT NULL AND role_id IS NOT NULL AND plan_id IS NOT NULL
    ),
    candidates AS (
        SELECT k.*, g.role_id, g.plan_id, r.rate
        FROM listing_keys k
        JOIN role_plan g ON g.company_id = k.company_id
        JOIN commission_rules r
          ON r.company_id = k.company_id AND r.plan_id = g.plan_id
         AND r.priority = k.priority AND r.match_id = k.match_id
    ),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, role_id, product_id
            ORDER BY priority, company_id, plan_id, rate NULLS LAST,
                     description NULLS LAST, barcode NULLS LAST, manufacturer NULLS LAST,
                     family NULLS LAST, category NULLS LAST, line NULLS LAST) AS rn
        FROM candidates
    )
    SELECT w.branch_id, w.role_id, j.role_name, w.product_id, w.description, w.barcode,
           w.manufacturer, w.brand, w.family, w.category, w.line, w.rate,
           CASE w.priority WHEN 1 THEN 'PRODUTO' WHEN 2 THEN 'FAMILIA' WHEN 3 THEN 'MARCA'
                WHEN 4 THEN 'FABRICANTE' WHEN 5 THEN 'CATEGORIA' WHEN 6 THEN 'LINHA'
                WHEN 7 THEN 'FILIAL' END AS level
    FROM ranked w
    LEFT JOIN job_roles j ON j.company_id = w.company_id AND j.role_id = w.role_id
    WHERE w.rn = 1
)
SELECT role_id, role_name, product_id, description, barcode, manufacturer, brand, family, category, line, rate, level
FROM matrix WHERE branch_id = 1 AND role_id IN (1, 5, 7, 22, 23, 28, 31, 32)
ORDER BY role_id, product_id
