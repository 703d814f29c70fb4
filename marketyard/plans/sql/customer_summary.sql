-- Per customer: orders, first and last order, units, revenue and mean order value.
WITH o AS (SELECT * FROM ({{fact_orders}}) WHERE user_id IS NOT NULL), t AS ({{order_totals_cte}}),
g AS (
  SELECT o.user_id, count(*) AS orders, min(o.transaction_date) AS first_order, max(o.transaction_date) AS last_order,
         CAST(COALESCE(sum(t.units), 0) AS BIGINT) AS units, CAST(COALESCE(sum(t.revenue), 0) AS DECIMAL(38, 2)) AS revenue
  FROM o LEFT JOIN t USING (order_id) GROUP BY 1
)
SELECT *, CAST(revenue AS DOUBLE) / orders AS mean_order_value FROM g
