-- Product keys with two or more distinct products rows.
WITH versions AS (SELECT DISTINCT * FROM products WHERE company_id IS NOT NULL AND product_id IS NOT NULL)
SELECT company_id, product_id, count(*) AS versions,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses,
       coalesce(bool_or(status IN (0, 2)), false) AS sellable
FROM versions GROUP BY company_id, product_id HAVING count(*) >= 2
