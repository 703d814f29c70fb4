-- Customers by month of first order, and how many order in each later month.
WITH a AS (
  SELECT DISTINCT user_id, date_trunc('month', transaction_date)::DATE AS month FROM ({{fact_orders}})
  WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL
), c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
x AS (
  SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INTEGER) AS month_offset, count(*) AS active
  FROM a JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT x.cohort, x.month_offset, s.cohort_size, x.active, x.active / s.cohort_size AS retention FROM x JOIN s USING (cohort)
