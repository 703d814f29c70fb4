-- Per merchant of the order fact: orders, delayed orders and their share, mean and largest delay.
WITH a AS (
  SELECT order_id, merchant_id FROM order_with_merchant_data
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, source_row DESC) = 1
), d AS (
  SELECT order_id, delay_in_days FROM order_delay
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, source_row DESC) = 1
)
SELECT merchant_id, count(*) AS orders, count(*) FILTER (WHERE delay_in_days > 0) AS delayed_orders,
       (count(*) FILTER (WHERE delay_in_days > 0)) / count(*) AS delayed_share,
       avg(delay_in_days) AS mean_delay, CAST(max(delay_in_days) AS INTEGER) AS max_delay
FROM a LEFT JOIN d USING (order_id) GROUP BY 1
