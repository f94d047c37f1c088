-- Distinct rules that can never apply: NULL key, a key no catalog row carries, or an unheld plan.
WITH keys AS (
    SELECT company_id, 1 AS priority, product_id AS match_id FROM products
    UNION SELECT company_id, 2, family_id FROM product_tree
    UNION SELECT company_id, 3, brand_id FROM product_tree
    UNION SELECT company_id, 4, manufacturer_id FROM products
    UNION SELECT company_id, 5, category_id FROM product_tree
    UNION SELECT company_id, 6, line_id FROM product_tree
    UNION SELECT company_id, 7, CAST(branch_id AS BIGINT) FROM assortment
),
held AS (
    SELECT DISTINCT company_id, plan_id FROM role_plans
    WHERE group_id = 1 AND company_id IS NOT NULL AND role_id IS NOT NULL AND plan_id IS NOT NULL
),
labelled AS (
    SELECT r.*,
           CASE WHEN r.company_id IS NULL OR r.plan_id IS NULL OR r.match_id IS NULL THEN 'null_key'
                WHEN NOT EXISTS (SELECT 1 FROM keys k WHERE k.company_id = r.company_id AND k.priority = r.priority
                                 AND k.match_id = r.match_id) THEN 'unknown_key'
                WHEN NOT EXISTS (SELECT 1 FROM held h WHERE h.company_id = r.company_id AND h.plan_id = r.plan_id)
                THEN 'no_role' END AS reason
    FROM (SELECT DISTINCT * FROM commission_rules) r
)
SELECT company_id, plan_id, priority, match_id, rate, reason FROM labelled WHERE reason IS NOT NULL
