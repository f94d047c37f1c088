-- Cells whose candidates come from two or more companies.
WITH candidates AS (
    WITH min_barcode AS (
        SELECT company_id, product_id, min(barcode) AS barcode
        FROM barcodes
        WHERE company_id IS NOT NULL AND product_id IS NOT NULL AND barcode IS NOT NULL
        GROUP BY company_id, product_id
    ),
    listing AS (
        SELECT DISTINCT a.company_id, a.branch_id, p.product_id, p.description, p.manufacturer_id,
               t.family_id, t.brand_id, t.category_id, t.line_id,
               n.manufacturer, n.family, n.category, n.line, b.barcode
        FROM assortment a
        JOIN products p ON p.company_id = a.company_id AND p.product_id = a.product_id AND p.status IN (0, 2)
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
    )
    SELECT k.branch_id, k.company_id, g.role_id, g.plan_id, k.product_id, k.priority, k.match_id,
           CASE k.priority WHEN 1 THEN 'PRODUTO' WHEN 2 THEN 'FAMILIA' WHEN 3 THEN 'MARCA'
                WHEN 4 THEN 'FABRICANTE' WHEN 5 THEN 'CATEGORIA' WHEN 6 THEN 'LINHA' WHEN 7 THEN 'FILIAL' END AS level,
           r.rate
    FROM listing_keys k
    JOIN role_plan g ON g.company_id = k.company_id
    JOIN commission_rules r
      ON r.company_id = k.company_id AND r.plan_id = g.plan_id AND r.priority = k.priority AND r.match_id = k.match_id
),
per_company AS (
    SELECT branch_id, role_id, product_id, company_id, min(priority) AS p
    FROM candidates GROUP BY branch_id, role_id, product_id, company_id
),
per_cell AS (
    SELECT *, min(p) OVER (PARTITION BY branch_id, role_id, product_id) AS low FROM per_company
)
SELECT branch_id, role_id, product_id, list_sort(list(company_id)) AS companies,
       list_sort(list(company_id) FILTER (WHERE p = low)) AS lowest_priority_companies
FROM per_cell GROUP BY branch_id, role_id, product_id HAVING count(*) >= 2
