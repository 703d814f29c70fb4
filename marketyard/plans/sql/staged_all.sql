-- Rows of all thirteen staged tables.
SELECT 'product_list' AS staged_table, (SELECT count(*) FROM product_list) AS rows
UNION ALL SELECT 'user_data', (SELECT count(*) FROM user_data)
UNION ALL SELECT 'credit_card', (SELECT count(*) FROM user_credit_card)
UNION ALL SELECT 'order_merchant_data', (SELECT count(*) FROM order_with_merchant_data)
UNION ALL SELECT 'merchant_data', (SELECT count(*) FROM merchant_data)
UNION ALL SELECT 'staff_data', (SELECT count(*) FROM staff_data)
UNION ALL SELECT 'campaign_data', (SELECT count(*) FROM campaign_data)
UNION ALL SELECT 'transactional_campaign_data', (SELECT count(*) FROM transactional_campaign_data)
UNION ALL SELECT 'order_product_list', (SELECT count(*) FROM ({{order_product_list}}))
UNION ALL SELECT 'line_item_data_prices', (SELECT count(*) FROM line_item_data_prices)
UNION ALL SELECT 'line_item_data_products', (SELECT count(*) FROM line_item_data_products)
UNION ALL SELECT 'output_order_data', (SELECT count(*) FROM order_data)
UNION ALL SELECT 'order_delays', (SELECT count(*) FROM order_delay)
