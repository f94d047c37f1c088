-- Distinct plan assignments of economic group 1.
SELECT DISTINCT company_id, role_id, plan_id
FROM role_plans
WHERE group_id = 1 AND company_id IS NOT NULL AND role_id IS NOT NULL AND plan_id IS NOT NULL
