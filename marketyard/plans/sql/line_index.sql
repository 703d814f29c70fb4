-- Each price row's position in the feed sorted by order (nulls last), then source order.
SELECT source_file, source_row, order_id,
       row_number() OVER (ORDER BY order_id ASC NULLS LAST, source_file, source_row) - 1 AS row_index
FROM line_item_data_prices
