-- The order delay family, unchanged.
SELECT order_id, delay_in_days, source_file, source_row FROM order_delay
