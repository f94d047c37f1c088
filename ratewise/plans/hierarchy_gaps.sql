-- Listed sellable products whose hierarchy is missing, incomplete or given twice.
WITH listed AS (
    SELECT DISTINCT a.company_id, a.product_id FROM assortment a
    WHERE a.company_id IS NOT NULL AND a.product_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM products p WHERE p.company_id = a.company_id AND p.product_id = a.product_id
                  AND p.status IN (0, 2))
),
tree AS (
    SELECT company_id, product_id, count(*) AS tree_rows, count(family_id) AS f, count(brand_id) AS b,
           count(category_id) AS c, count(line_id) AS l
    FROM (SELECT DISTINCT company_id, product_id, family_id, brand_id, category_id, line_id FROM product_tree
          WHERE company_id IS NOT NULL AND product_id IS NOT NULL)
    GROUP BY company_id, product_id
),
manu AS (
    SELECT company_id, product_id, count(manufacturer_id) AS m FROM products
    WHERE company_id IS NOT NULL AND product_id IS NOT NULL GROUP BY company_id, product_id
),
joined AS (
    SELECT l.company_id, l.product_id, coalesce(t.tree_rows, 0) AS tree_rows,
           list_filter([CASE WHEN coalesce(t.f, 0) = 0 THEN 'family' END,
                        CASE WHEN coalesce(t.b, 0) = 0 THEN 'brand' END,
                        CASE WHEN coalesce(t.c, 0) = 0 THEN 'category' END,
                        CASE WHEN coalesce(t.l, 0) = 0 THEN 'line' END,
                        CASE WHEN coalesce(m.m, 0) = 0 THEN 'manufacturer' END], lambda x: x IS NOT NULL) AS missing
    FROM listed l
    LEFT JOIN tree t ON t.company_id = l.company_id AND t.product_id = l.product_id
    LEFT JOIN manu m ON m.company_id = l.company_id AND m.product_id = l.product_id
)
SELECT company_id, product_id, tree_rows, missing FROM joined WHERE len(missing) > 0 OR tree_rows > 1
