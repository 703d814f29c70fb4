-- Order transaction dates parsed per row from the accepted layouts.
SELECT source_file, source_row, order_id, transaction_date, {{timestamp_layouts}} AS transaction_ts
FROM (SELECT *, trim(transaction_date) AS __td FROM order_data)
