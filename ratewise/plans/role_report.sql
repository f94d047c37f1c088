-- The role cards of each lookup: label, role, rate as a double and level.
WITH batch AS (
    WITH req AS (
        SELECT DISTINCT request_id, branch_raw, roles_raw, barcode_raw, code_raw FROM lookup_requests
    ),
    parsed AS (
        SELECT request_id,
               CASE WHEN regexp_matches(coalesce(code_raw, ''), '[0-9]') THEN 'code'
                    WHEN regexp_matches(coalesce(barcode_raw, ''), '[0-9]') THEN 'barcode' END AS mode,
               TRY_CAST(regexp_replace(coalesce(code_raw, ''), '[^0-9]+', '', 'g') AS BIGINT) AS code,
               regexp_replace(coalesce(barcode_raw, ''), '[^0-9]+', '', 'g') AS barcode,
               CASE WHEN regexp_replace(coalesce(branch_raw, ''), '[^0-9]+', '', 'g') = '' THEN 1
                    ELSE TRY_CAST(regexp_replace(branch_raw, '[^0-9]+', '', 'g') AS INTEGER) END AS branch_id,
               CASE WHEN roles_raw IS NULL OR roles_raw = '' THEN [1, 5, 7, 22, 23, 28, 31, 32]
                    ELSE list_transform(regexp_extract_all(roles_raw, '[0-9]+'), lambda x: TRY_CAST(x AS INTEGER)) END
               AS roles
        FROM req
    ),
    sellable AS (
        SELECT company_id, product_id, description, manufacturer_id FROM products
        WHERE status IN (0, 2) AND company_id IS NOT NULL AND product_id IS NOT NULL
    ),
    min_barcode AS (
        SELECT company_id, product_id, min(barcode) AS barcode FROM barcodes
        WHERE company_id IS NOT NULL AND product_id IS NOT NULL AND barcode IS NOT NULL
        GROUP BY company_id, product_id
    ),
    sheet AS (
        SELECT DISTINCT p.company_id, p.product_id, p.description, p.manufacturer_id,
               t.family_id, t.brand_id, t.category_id, t.line_id, n.manufacturer, n.family, n.category, n.line
        FROM sellable p
        LEFT JOIN product_tree t ON t.company_id = p.company_id AND t.product_id = p.product_id
        LEFT JOIN product_names n ON n.company_id = p.company_id AND n.product_id = p.product_id
    ),
    code_listing AS (
        SELECT DISTINCT q.branch_id, CAST(q.code AS VARCHAR) AS scope, s.*, b.barcode
        FROM (SELECT DISTINCT branch_id, code FROM parsed WHERE mode = 'code' AND code IS NOT NULL) q
        JOIN assortment a ON a.branch_id = q.branch_id AND a.product_id = q.code
        JOIN sheet s ON s.company_id = a.company_id AND s.product_id = a.product_id
        LEFT JOIN min_barcode b ON b.company_id = s.company_id AND b.product_id = s.product_id
    ),
    barcode_listing AS (
        SELECT DISTINCT q.branch_id, q.barcode AS scope, s.*, q.barcode
        FROM (SELECT DISTINCT branch_id, barcode FROM parsed WHERE mode = 'barcode') q
        JOIN assortment a ON a.branch_id = q.branch_id
        JOIN sheet s ON s.company_id = a.company_id AND s.product_id = a.product_id
        WHERE EXISTS (SELECT 1 FROM barcodes c WHERE c.company_id = s.company_id AND c.product_id = s.product_id
                      AND c.barcode = q.barcode)
    ),
    listing AS (
        SELECT 'code' AS mode, * FROM code_listing UNION ALL SELECT 'barcode', * FROM barcode_listing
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
        SELECT k.*, g.role_id, g.plan_id, r.rate,
               row_number() OVER (PARTITION BY k.mode, k.scope, k.branch_id, g.role_id, k.product_id
                   ORDER BY k.priority, k.company_id, g.plan_id, r.rate NULLS LAST, k.description NULLS LAST,
                            k.barcode NULLS LAST, k.manufacturer NULLS LAST, k.family NULLS LAST,
                            k.category NULLS LAST, k.line NULLS LAST) AS rn
        FROM listing_keys k
        JOIN role_plan g ON g.company_id = k.company_id
        JOIN commission_rules r ON r.company_id = k.company_id AND r.plan_id = g.plan_id
         AND r.priority = k.priority AND r.match_id = k.match_id
    ),
    answers AS (
        SELECT w.mode, w.scope, w.branch_id, w.role_id, j.role_name, w.product_id, w.description, w.barcode,
               w.manufacturer, CAST(NULL AS VARCHAR) AS brand, w.family, w.category, w.line, w.rate,
               CASE w.priority WHEN 1 THEN 'PRODUTO' WHEN 2 THEN 'FAMILIA' WHEN 3 THEN 'MARCA' WHEN 4 THEN 'FABRICANTE'
                    WHEN 5 THEN 'CATEGORIA' WHEN 6 THEN 'LINHA' WHEN 7 THEN 'FILIAL' END AS level
        FROM ranked w
        LEFT JOIN job_roles j ON j.company_id = w.company_id AND j.role_id = w.role_id
        WHERE w.rn = 1
    )
    SELECT p.request_id, a.role_id, a.role_name, a.product_id, a.description, a.barcode, a.manufacturer, a.brand,
           a.family, a.category, a.line, a.rate, a.level
    FROM parsed p
    JOIN answers a ON a.mode = p.mode AND a.branch_id = p.branch_id
     AND a.scope = CASE WHEN p.mode = 'code' THEN CAST(p.code AS VARCHAR) ELSE p.barcode END
    WHERE list_contains(p.roles, a.role_id)
)
SELECT request_id, product_id,
       CASE WHEN role_name IS NULL OR role_name = '' THEN 'Cargo ' || CAST(role_id AS VARCHAR) ELSE role_name END AS label,
       role_id, CAST(rate AS DOUBLE) AS rate,
       CASE WHEN level IS NULL OR level = '' THEN '—' ELSE level END AS level
FROM batch
