-- How many orders have each number of lines, and their share of all orders.
WITH o AS (SELECT order_id FROM ({{fact_orders}})), t AS ({{order_totals_cte}}),
h AS (SELECT CAST(COALESCE(t.lines, 0) AS BIGINT) AS lines, count(*) AS orders FROM o LEFT JOIN t USING (order_id) GROUP BY 1)
SELECT lines, orders, orders / sum(orders) OVER () AS share FROM h
