-- Per staff member: orders, their revenue, delayed orders and mean delay.
WITH o AS (SELECT * FROM ({{fact_orders}})), t AS ({{order_totals_cte}})
SELECT o.staff_id, count(*) AS orders, CAST(COALESCE(sum(t.revenue), 0) AS DECIMAL(38, 2)) AS revenue,
       count(*) FILTER (WHERE o.delay_in_days > 0) AS delayed_orders, avg(o.delay_in_days) AS mean_delay
FROM o LEFT JOIN t USING (order_id) GROUP BY 1
