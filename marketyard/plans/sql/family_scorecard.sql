-- Per raw family: rows, distinct and repeated keys, exact repeat rows (source columns ignored), null keys and files.
SELECT 'product_list' AS family, count(*) AS rows, count(DISTINCT product_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM product_list WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, product_type, CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END FROM product_list)) AS repeat_rows,
  count(*) FILTER (WHERE product_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM product_list
UNION ALL
SELECT 'user_data' AS family, count(*) AS rows, count(DISTINCT user_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM user_data WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, name, creation_date, street, state, city, country, birthdate, gender, device_address, user_type FROM user_data)) AS repeat_rows,
  count(*) FILTER (WHERE user_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM user_data
UNION ALL
SELECT 'user_credit_card' AS family, count(*) AS rows, count(DISTINCT user_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM user_credit_card WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, name, credit_card_number, issuing_bank FROM user_credit_card)) AS repeat_rows,
  count(*) FILTER (WHERE user_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM user_credit_card
UNION ALL
SELECT 'merchant_data' AS family, count(*) AS rows, count(DISTINCT merchant_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM merchant_data WHERE merchant_id IS NOT NULL GROUP BY merchant_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT merchant_id, name, creation_date, street, state, city, country, contact_number FROM merchant_data)) AS repeat_rows,
  count(*) FILTER (WHERE merchant_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM merchant_data
UNION ALL
SELECT 'staff_data' AS family, count(*) AS rows, count(DISTINCT staff_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM staff_data WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT staff_id, name, job_level, street, state, city, country, contact_number, creation_date FROM staff_data)) AS repeat_rows,
  count(*) FILTER (WHERE staff_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM staff_data
UNION ALL
SELECT 'campaign_data' AS family, count(*) AS rows, count(DISTINCT campaign_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM campaign_data WHERE campaign_id IS NOT NULL GROUP BY campaign_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT campaign_id, campaign_name, campaign_description, discount FROM campaign_data)) AS repeat_rows,
  count(*) FILTER (WHERE campaign_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM campaign_data
UNION ALL
SELECT 'transactional_campaign_data' AS family, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM transactional_campaign_data WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, campaign_id, transaction_date, estimated_arrival, availed FROM transactional_campaign_data)) AS repeat_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM transactional_campaign_data
UNION ALL
SELECT 'order_data' AS family, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM order_data WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, user_id, transaction_date, estimated_arrival FROM order_data)) AS repeat_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM order_data
UNION ALL
SELECT 'order_with_merchant_data' AS family, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM order_with_merchant_data WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, merchant_id, staff_id FROM order_with_merchant_data)) AS repeat_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM order_with_merchant_data
UNION ALL
SELECT 'order_delay' AS family, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM order_delay WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, delay_in_days FROM order_delay)) AS repeat_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM order_delay
UNION ALL
SELECT 'line_item_data_prices' AS family, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM line_item_data_prices WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END, quantity FROM line_item_data_prices)) AS repeat_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM line_item_data_prices
UNION ALL
SELECT 'line_item_data_products' AS family, count(*) AS rows, count(DISTINCT order_id) AS distinct_keys,
  (SELECT COALESCE(sum(n), 0) FROM (SELECT count(*) AS n FROM line_item_data_products WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS repeated_key_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT order_id, product_name, product_id FROM line_item_data_products)) AS repeat_rows,
  count(*) FILTER (WHERE order_id IS NULL) AS null_keys, count(DISTINCT source_file) AS files
FROM line_item_data_products
