-- Revenue, units, lines and orders per month and product type (lower-cased, trimmed).
WITH o AS (SELECT order_id, date_trunc('month', transaction_date)::DATE AS month FROM ({{fact_orders}}) WHERE transaction_date IS NOT NULL),
l AS (SELECT * FROM ({{fact_line_items}})),
p AS (SELECT product_id, lower(trim(product_type)) AS product_type FROM ({{dim_product}}))
SELECT o.month, p.product_type, count(DISTINCT l.order_id) AS orders, count(*) AS lines,
       CAST(COALESCE(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(sum(l.price * l.quantity), 0) AS DECIMAL(38, 2)) AS revenue
FROM l JOIN o USING (order_id) LEFT JOIN p USING (product_id)
GROUP BY 1, 2
