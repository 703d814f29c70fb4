-- Nearest-rank median, 90th and 99th percentile of order value per month.
WITH o AS (SELECT order_id, date_trunc('month', transaction_date)::DATE AS month FROM ({{fact_orders}}) WHERE transaction_date IS NOT NULL),
t AS (SELECT order_id, CAST(revenue AS DECIMAL(38, 2)) AS value FROM ({{order_totals_cte}}) WHERE priced_lines > 0),
v AS (SELECT month, value, row_number() OVER (PARTITION BY month ORDER BY value, order_id) AS r, count(*) OVER (PARTITION BY month) AS n FROM o JOIN t USING (order_id))
SELECT month, max(n) AS orders,
       max(value) FILTER (WHERE r = (n * 50 + 99) // 100) AS p50,
       max(value) FILTER (WHERE r = (n * 90 + 99) // 100) AS p90,
       max(value) FILTER (WHERE r = (n * 99 + 99) // 100) AS p99
FROM v GROUP BY 1
