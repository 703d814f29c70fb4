-- Orders, customers, units and revenue per merchant and month; orders without lines count with 0.
WITH o AS (SELECT * FROM ({{fact_orders}}) WHERE transaction_date IS NOT NULL),
t AS ({{order_totals_cte}})
SELECT o.merchant_id, date_trunc('month', o.transaction_date)::DATE AS month, count(*) AS orders,
       count(DISTINCT o.user_id) AS customers, CAST(COALESCE(sum(t.units), 0) AS BIGINT) AS units,
       CAST(COALESCE(sum(t.revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM o LEFT JOIN t USING (order_id) GROUP BY 1, 2
