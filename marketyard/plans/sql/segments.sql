-- Revenue and customers per country and customer type; unknown users fall in the null group.
WITH o AS (SELECT * FROM ({{fact_orders}})), t AS ({{order_totals_cte}}),
c AS (SELECT user_id, country, lower(trim(user_type)) AS user_type FROM ({{dim_customer}}))
SELECT c.country, c.user_type, count(DISTINCT o.user_id) AS customers, count(*) AS orders,
       CAST(COALESCE(sum(t.revenue), 0) AS DECIMAL(38, 2)) AS revenue
FROM o LEFT JOIN t USING (order_id) LEFT JOIN c ON o.user_id = c.user_id GROUP BY 1, 2
