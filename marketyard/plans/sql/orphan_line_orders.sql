-- Lines of either feed whose order was never assigned.
SELECT 'prices' AS feed, source_file, source_row, order_id FROM line_item_data_prices
WHERE order_id NOT IN (SELECT order_id FROM order_with_merchant_data)
UNION ALL
SELECT 'products' AS feed, source_file, source_row, order_id FROM line_item_data_products
WHERE order_id NOT IN (SELECT order_id FROM order_with_merchant_data)
