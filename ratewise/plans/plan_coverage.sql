-- Every plan seen in role_plans or rules, with its group-1 roles, its distinct rule keys and a status.
WITH plans AS (
    SELECT company_id, plan_id FROM role_plans WHERE company_id IS NOT NULL AND plan_id IS NOT NULL
    UNION SELECT company_id, plan_id FROM commission_rules WHERE company_id IS NOT NULL AND plan_id IS NOT NULL
),
counted AS (
    SELECT p.company_id, p.plan_id,
           (SELECT count(DISTINCT role_id) FROM role_plans g WHERE g.group_id = 1 AND g.company_id = p.company_id
              AND g.plan_id = p.plan_id) AS roles,
           (SELECT count(*) FROM (SELECT DISTINCT priority, match_id FROM commission_rules c
              WHERE c.company_id = p.company_id AND c.plan_id = p.plan_id AND c.match_id IS NOT NULL)) AS rules
    FROM plans p
)
SELECT company_id, plan_id, roles, rules,
       CASE WHEN rules = 0 THEN 'no_rules' WHEN roles = 0 THEN 'no_roles' ELSE 'ok' END AS status
FROM counted
