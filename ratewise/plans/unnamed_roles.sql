-- Group-1 roles without a name row, with only empty names, or with several name rows.
WITH roles AS (
    SELECT DISTINCT company_id, role_id FROM role_plans
    WHERE group_id = 1 AND company_id IS NOT NULL AND role_id IS NOT NULL AND plan_id IS NOT NULL
),
named AS (
    SELECT r.company_id, r.role_id, count(j.role_id) AS names, count(DISTINCT j.role_name) AS distinct_names,
           count(*) FILTER (WHERE j.role_name IS NOT NULL AND j.role_name <> '') AS filled
    FROM roles r LEFT JOIN job_roles j ON j.company_id = r.company_id AND j.role_id = r.role_id
    GROUP BY r.company_id, r.role_id
)
SELECT company_id, role_id, names, distinct_names,
       CASE WHEN names = 0 THEN 'no_row' WHEN filled = 0 THEN 'empty' WHEN names > 1 THEN 'repeated' END AS problem
FROM named
WHERE names = 0 OR filled = 0 OR names > 1
