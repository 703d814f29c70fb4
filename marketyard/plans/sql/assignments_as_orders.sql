-- Order assignments projected onto the order fact columns.
SELECT source_file, source_row, order_id, CAST(NULL AS VARCHAR) AS user_id, merchant_id, staff_id,
       CAST(NULL AS TIMESTAMP) AS transaction_date, CAST(NULL AS TIMESTAMP) AS estimated_arrival, CAST(NULL AS INTEGER) AS delay_in_days
FROM order_with_merchant_data
