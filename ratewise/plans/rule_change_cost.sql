-- All sales priced under the two latest rule sets, per branch and role.
WITH latest AS (
    SELECT max(published_on) AS new_on, max(published_on) FILTER (WHERE published_on < (SELECT max(published_on) FROM rule_versions)) AS old_on
    FROM rule_versions
),
sales AS (
    SELECT DISTINCT ON (sale_id) * FROM sold_items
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
ranked AS (
    SELECT r.published_on, k.branch_id, g.role_id, k.product_id, r.priority, r.rate,
           row_number() OVER (PARTITION BY r.published_on, k.branch_id, g.role_id, k.product_id
                              ORDER BY r.priority, r.company_id, r.plan_id, r.rate NULLS LAST) AS rn
    FROM listing_keys k
    JOIN role_plans g ON g.company_id = k.company_id AND g.group_id = 1 AND g.role_id IS NOT NULL
    JOIN rule_versions r ON r.company_id = k.company_id AND r.plan_id = g.plan_id AND r.priority = k.priority AND r.match_id = k.match_id
),
priced AS (
    SELECT s.branch_id, s.role_id,
           coalesce(s.amount * o.rate * CAST(0.01 AS DECIMAL(3, 2)), 0) AS old_commission,
           coalesce(s.amount * n.rate * CAST(0.01 AS DECIMAL(3, 2)), 0) AS new_commission
    FROM sales s CROSS JOIN latest
    LEFT JOIN ranked o ON o.rn = 1 AND o.published_on = old_on AND o.branch_id = s.branch_id AND o.role_id = s.role_id AND o.product_id = s.product_id
    LEFT JOIN ranked n ON n.rn = 1 AND n.published_on = new_on AND n.branch_id = s.branch_id AND n.role_id = s.role_id AND n.product_id = s.product_id
)
SELECT branch_id, role_id, sum(old_commission) AS old_commission, sum(new_commission) AS new_commission,
       sum(new_commission) - sum(old_commission) AS difference, count(*) FILTER (WHERE old_commission <> new_commission) AS changed_sales
FROM priced GROUP BY ALL
