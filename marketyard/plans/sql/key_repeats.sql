-- Repeated and null keys of the families that feed keyed tables, with distinct rows ignoring the source columns.
SELECT 'product_list' AS family, product_id AS key_value, count(*) AS rows,
       count(DISTINCT (product_id, product_name, product_type, CASE WHEN isnan(price) THEN 'NaN' ELSE CAST(price AS VARCHAR) END)) AS distinct_rows
FROM product_list GROUP BY 2 HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'user_data', user_id, count(*), count(DISTINCT (user_id, name, creation_date, street, state, city, country, birthdate, gender, device_address, user_type))
FROM user_data GROUP BY 2 HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'merchant_data', merchant_id, count(*), count(DISTINCT (merchant_id, name, creation_date, street, state, city, country, contact_number))
FROM merchant_data GROUP BY 2 HAVING count(*) > 1 OR merchant_id IS NULL
UNION ALL
SELECT 'staff_data', staff_id, count(*), count(DISTINCT (staff_id, name, job_level, street, state, city, country, contact_number, creation_date))
FROM staff_data GROUP BY 2 HAVING count(*) > 1 OR staff_id IS NULL
UNION ALL
SELECT 'campaign_data', campaign_id, count(*), count(DISTINCT (campaign_id, campaign_name, campaign_description, discount))
FROM campaign_data GROUP BY 2 HAVING count(*) > 1 OR campaign_id IS NULL
UNION ALL
SELECT 'order_with_merchant_data', order_id, count(*), count(DISTINCT (order_id, merchant_id, staff_id))
FROM order_with_merchant_data GROUP BY 2 HAVING count(*) > 1 OR order_id IS NULL
