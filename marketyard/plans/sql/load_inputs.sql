-- Rows and columns of each load's main input family.
SELECT 'dim_product' AS load_name, (SELECT count(*) FROM product_list) AS input_rows, 6 AS input_columns
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM user_data), 13
UNION ALL SELECT 'dim_merchant', (SELECT count(*) FROM merchant_data), 10
UNION ALL SELECT 'dim_staff', (SELECT count(*) FROM staff_data), 11
UNION ALL SELECT 'dim_campaign', (SELECT count(*) FROM campaign_data), 6
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM order_with_merchant_data), 5
UNION ALL SELECT 'fact_campaign_transactions', (SELECT count(*) FROM transactional_campaign_data), 7
UNION ALL SELECT 'fact_line_items', (SELECT count(*) FROM line_item_data_prices), 5
