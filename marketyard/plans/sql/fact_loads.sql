-- Input, stored and rejected rows of the three fact loads.
SELECT 'fact_orders' AS table_name, (SELECT count(*) FROM order_with_merchant_data) AS input_rows,
       (SELECT count(*) FROM ({{fact_orders}})) AS stored_rows, 0 AS rejected_rows
UNION ALL SELECT 'fact_campaign_transactions', (SELECT count(*) FROM transactional_campaign_data),
  (SELECT count(*) FROM ({{fact_campaign_transactions}})),
  (SELECT count(*) FROM transactional_campaign_data) - (SELECT count(*) FROM ({{fact_campaign_transactions}}))
UNION ALL SELECT 'fact_line_items', (SELECT count(*) FROM line_item_data_prices),
  (SELECT count(*) FROM ({{fact_line_items}})),
  (SELECT count(*) FROM line_item_data_prices) - (SELECT count(*) FROM ({{fact_line_items}}))
