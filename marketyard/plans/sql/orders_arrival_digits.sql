-- Orders with the estimated arrival reduced to its ASCII digits.
SELECT order_id, user_id, transaction_date, regexp_replace(estimated_arrival, '[^0-9]', '', 'g') AS estimated_arrival, source_file, source_row
FROM order_data
