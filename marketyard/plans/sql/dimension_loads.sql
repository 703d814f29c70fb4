-- Input, stored and rejected rows of the five dimension loads.
SELECT 'dim_product' AS table_name, (SELECT count(*) FROM product_list) AS input_rows,
       (SELECT count(*) FROM ({{dim_product}})) AS stored_rows, 0 AS rejected_rows
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM user_data), (SELECT count(*) FROM ({{dim_customer}})), 0
UNION ALL SELECT 'dim_merchant', (SELECT count(*) FROM merchant_data), (SELECT count(*) FROM ({{dim_merchant}})),
  (SELECT count(*) FROM (SELECT trim(creation_date) AS __td, creation_date FROM merchant_data)
   WHERE creation_date <> '' AND upper(trim(creation_date)) NOT IN ('N/A','NAT','NULL','NAN','NONE') AND ({{timestamp_layouts}}) IS NULL)
UNION ALL SELECT 'dim_staff', (SELECT count(*) FROM staff_data), (SELECT count(*) FROM ({{dim_staff}})),
  (SELECT count(*) FROM (SELECT trim(creation_date) AS __td, creation_date FROM staff_data)
   WHERE creation_date <> '' AND upper(trim(creation_date)) NOT IN ('N/A','NAT','NULL','NAN','NONE') AND ({{timestamp_layouts}}) IS NULL)
UNION ALL SELECT 'dim_campaign', (SELECT count(*) FROM campaign_data), (SELECT count(*) FROM ({{dim_campaign}})),
  (SELECT count(*) FROM ({{campaign_rejects}}))
