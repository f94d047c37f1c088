-- Commission of all sales per role and choice of plan.  Every choice is priced
-- in full: the role's plans of the chosen company are replaced by the one plan.
WITH held AS (
    SELECT DISTINCT company_id, role_id, plan_id FROM role_plans
    WHERE group_id = 1 AND company_id IS NOT NULL AND role_id IS NOT NULL AND plan_id IS NOT NULL
),
plans AS (
    SELECT company_id, plan_id FROM held
    UNION SELECT company_id, plan_id FROM commission_rules WHERE company_id IS NOT NULL AND plan_id IS NOT NULL
),
choices AS (
    SELECT DISTINCT h.company_id, h.role_id, p.plan_id FROM held h JOIN plans p USING (company_id)
),
assigned AS (  -- the plans of a role under each choice; a choice of nothing leaves them as they are
    SELECT company_id AS c, role_id, plan_id AS p, company_id, plan_id FROM choices
    UNION ALL SELECT c.company_id, c.role_id, c.plan_id, h.company_id, h.plan_id
    FROM choices c JOIN held h ON h.role_id = c.role_id AND h.company_id <> c.company_id
    UNION ALL SELECT -1, role_id, -1, company_id, plan_id FROM held
),
sold AS (
    SELECT branch_id, role_id, product_id, sum(amount) AS amount
    FROM (SELECT DISTINCT ON (sale_id) * FROM sold_items) GROUP BY ALL
),
listing AS (
    SELECT DISTINCT a.company_id, a.branch_id, p.product_id, p.manufacturer_id, t.family_id, t.brand_id, t.category_id, t.line_id
    FROM assortment a
    JOIN products p ON p.company_id = a.company_id AND p.product_id = a.product_id AND p.status IN (0, 2)
    LEFT JOIN product_tree t ON t.company_id = p.company_id AND t.product_id = p.product_id
    WHERE a.branch_id IS NOT NULL
),
listing_keys AS (
    SELECT company_id, branch_id, product_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS priority,
           unnest([product_id, family_id, brand_id, manufacturer_id, category_id, line_id, branch_id]) AS match_id
    FROM listing
),
best AS (
    SELECT k.branch_id, k.product_id, k.company_id, r.plan_id,
           min((r.priority, r.company_id, r.plan_id, r.rate IS NULL, coalesce(r.rate, 0))) AS win
    FROM listing_keys k JOIN commission_rules r USING (company_id, priority, match_id)
    WHERE (k.branch_id, k.product_id) IN (SELECT (branch_id, product_id) FROM sold)
    GROUP BY ALL
),
priced AS (
    SELECT a.c, a.role_id, a.p, s.amount, min(b.win) AS win
    FROM sold s JOIN best b USING (branch_id, product_id)
    JOIN assigned a ON a.role_id = s.role_id AND a.company_id = b.company_id AND a.plan_id = b.plan_id
    GROUP BY a.c, a.role_id, a.p, s.branch_id, s.product_id, s.amount
),
totals AS (
    SELECT c, role_id, p, sum(CAST(amount AS DECIMAL(20, 2)) * CAST(win[5] AS DECIMAL(9, 4)) * CAST(0.01 AS DECIMAL(3, 2))) AS commission
    FROM priced GROUP BY ALL
)
SELECT c.company_id, c.role_id, c.plan_id, (c.company_id, c.role_id, c.plan_id) IN (SELECT (company_id, role_id, plan_id) FROM held) AS held,
       coalesce(t.commission, 0) AS commission, coalesce(n.commission, 0) AS current_commission
FROM choices c
LEFT JOIN totals t ON t.c = c.company_id AND t.role_id = c.role_id AND t.p = c.plan_id
LEFT JOIN totals n ON n.c = -1 AND n.role_id = c.role_id
