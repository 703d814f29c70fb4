-- The order fact: latest assignment per order with its latest delay and latest order export row.
WITH a AS (
  SELECT order_id, merchant_id, staff_id FROM order_with_merchant_data
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, source_row DESC) = 1
), d AS (
  SELECT order_id, delay_in_days FROM order_delay
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, source_row DESC) = 1
), o AS (
  SELECT order_id, user_id, trim(transaction_date) AS td, estimated_arrival FROM order_data
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, source_row DESC) = 1
), j AS (
  SELECT a.order_id, o.user_id, a.merchant_id, a.staff_id,
    CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(td, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(td, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(td, '%Y-%m-%d')
         WHEN regexp_full_match(td, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(td, '%m/%d/%Y') END AS transaction_date,
    TRY_CAST(NULLIF(regexp_replace(o.estimated_arrival, '[^0-9]', '', 'g'), '') AS INTEGER) AS days,
    CAST(d.delay_in_days AS INTEGER) AS delay_in_days
  FROM a LEFT JOIN d USING (order_id) LEFT JOIN o USING (order_id)
)
SELECT order_id, user_id, merchant_id, staff_id, transaction_date,
       transaction_date + to_days(days) AS estimated_arrival, delay_in_days
FROM j
