-- Per company, plan and priority: rules, keys, repeats, conflicts, NULL and zero rates, range.
WITH per_key AS (
    SELECT company_id, plan_id, priority, match_id, count(*) AS n,
           count(DISTINCT rate) + max(CASE WHEN rate IS NULL THEN 1 ELSE 0 END) AS rates,
           count(*) FILTER (WHERE rate IS NULL) AS null_rates,
           count(*) FILTER (WHERE rate = 0) AS zero_rates,
           min(rate) AS lo, max(rate) AS hi
    FROM commission_rules GROUP BY company_id, plan_id, priority, match_id
)
SELECT company_id, plan_id, priority,
       CASE priority WHEN 1 THEN 'PRODUTO' WHEN 2 THEN 'FAMILIA' WHEN 3 THEN 'MARCA' WHEN 4 THEN 'FABRICANTE'
            WHEN 5 THEN 'CATEGORIA' WHEN 6 THEN 'LINHA' WHEN 7 THEN 'FILIAL' END AS level,
       sum(n) AS rules, count(match_id) AS match_keys,
       coalesce(sum(n) FILTER (WHERE match_id IS NULL), 0) AS null_keys,
       count(*) FILTER (WHERE match_id IS NOT NULL AND rates >= 2) AS conflicting_keys,
       sum(null_rates) AS null_rates, sum(zero_rates) AS zero_rates, min(lo) AS min_rate, max(hi) AS max_rate
FROM per_key GROUP BY company_id, plan_id, priority
