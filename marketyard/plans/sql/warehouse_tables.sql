-- Rows and distinct keys of the eight warehouse tables.
SELECT 'dim_product' AS table_name, count(*) AS stored_rows, count(DISTINCT product_id) AS distinct_keys FROM ({{dim_product}})
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT user_id) FROM ({{dim_customer}})
UNION ALL SELECT 'dim_merchant', count(*), count(DISTINCT merchant_id) FROM ({{dim_merchant}})
UNION ALL SELECT 'dim_staff', count(*), count(DISTINCT staff_id) FROM ({{dim_staff}})
UNION ALL SELECT 'dim_campaign', count(*), count(DISTINCT campaign_id) FROM ({{dim_campaign}})
UNION ALL SELECT 'fact_orders', count(*), count(DISTINCT order_id) FROM ({{fact_orders}})
UNION ALL SELECT 'fact_campaign_transactions', count(*), count(DISTINCT transaction_id) FROM ({{fact_campaign_transactions}})
UNION ALL SELECT 'fact_line_items', count(*), count(DISTINCT line_item_id) FROM ({{fact_line_items}})
