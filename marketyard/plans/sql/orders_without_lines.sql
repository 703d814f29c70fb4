-- Assigned orders with no line in either feed, with their latest assignment.
SELECT order_id, merchant_id, staff_id FROM order_with_merchant_data
WHERE order_id NOT IN (SELECT order_id FROM line_item_data_prices UNION SELECT order_id FROM line_item_data_products)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_file DESC, source_row DESC) = 1
