-- Export files behind every family: format from the extension, rows, largest row and rank by name.
WITH f AS (
  SELECT 'product_list' AS family, source_file, source_row FROM product_list
  UNION ALL SELECT 'user_data', source_file, source_row FROM user_data
  UNION ALL SELECT 'user_credit_card', source_file, source_row FROM user_credit_card
  UNION ALL SELECT 'merchant_data', source_file, source_row FROM merchant_data
  UNION ALL SELECT 'staff_data', source_file, source_row FROM staff_data
  UNION ALL SELECT 'campaign_data', source_file, source_row FROM campaign_data
  UNION ALL SELECT 'transactional_campaign_data', source_file, source_row FROM transactional_campaign_data
  UNION ALL SELECT 'order_data', source_file, source_row FROM order_data
  UNION ALL SELECT 'order_with_merchant_data', source_file, source_row FROM order_with_merchant_data
  UNION ALL SELECT 'order_delay', source_file, source_row FROM order_delay
  UNION ALL SELECT 'line_item_data_prices', source_file, source_row FROM line_item_data_prices
  UNION ALL SELECT 'line_item_data_products', source_file, source_row FROM line_item_data_products
), g AS (
  SELECT family, source_file, count(*) AS rows, max(source_row) AS max_row FROM f GROUP BY 1, 2
)
SELECT family, source_file,
       CASE regexp_extract(source_file, '\.([^./]+)$', 1) WHEN 'pkl' THEN 'pickle' ELSE regexp_extract(source_file, '\.([^./]+)$', 1) END AS format,
       rows, max_row, CAST(row_number() OVER (PARTITION BY family ORDER BY source_file) AS INTEGER) AS file_rank
FROM g
