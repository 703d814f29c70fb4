-- The five products with the most units within each product type, ties by product id.
WITH u AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM ({{fact_line_items}})
  WHERE product_id IS NOT NULL GROUP BY 1 HAVING sum(quantity) > 0
), p AS (SELECT product_id, product_name, lower(trim(product_type)) AS product_type FROM ({{dim_product}})),
r AS (
  SELECT p.product_type, CAST(row_number() OVER (PARTITION BY p.product_type ORDER BY u.units DESC, u.product_id) AS INTEGER) AS rank,
         u.product_id, p.product_name, u.units
  FROM u JOIN p USING (product_id)
)
SELECT * FROM r WHERE rank <= 5
