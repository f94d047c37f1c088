-- Roles holding two or more distinct group-1 plans.
WITH g AS (
    SELECT DISTINCT company_id, role_id, plan_id FROM role_plans
    WHERE group_id = 1 AND company_id IS NOT NULL AND role_id IS NOT NULL AND plan_id IS NOT NULL
)
SELECT company_id, role_id, list_sort(list(plan_id)) AS plans, CAST(count(*) AS INTEGER) AS plan_count
FROM g GROUP BY company_id, role_id HAVING count(*) >= 2
