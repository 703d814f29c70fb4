-- Per campaign: transactions, availed count and rate, revenue of orders with availed and other transactions.
WITH x AS (SELECT * FROM ({{fact_campaign_transactions}}) WHERE campaign_id IS NOT NULL),
t AS ({{order_totals_cte}}),
c AS (SELECT campaign_id, count(*) AS transactions, count(*) FILTER (WHERE availed) AS availed FROM x GROUP BY 1),
k AS (SELECT DISTINCT campaign_id, order_id, availed FROM x WHERE order_id IS NOT NULL),
r AS (
  SELECT k.campaign_id, sum(t.revenue) FILTER (WHERE k.availed) AS ra, sum(t.revenue) FILTER (WHERE NOT k.availed) AS ro
  FROM k LEFT JOIN t USING (order_id) GROUP BY 1
)
SELECT c.campaign_id, d.discount, c.transactions, c.availed, c.availed / c.transactions AS availment_rate,
       CAST(COALESCE(r.ra, 0) AS DECIMAL(38, 2)) AS revenue_availed, CAST(COALESCE(r.ro, 0) AS DECIMAL(38, 2)) AS revenue_other
FROM c LEFT JOIN r USING (campaign_id) LEFT JOIN ({{dim_campaign}}) d USING (campaign_id)
