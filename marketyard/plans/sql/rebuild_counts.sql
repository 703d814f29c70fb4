-- Rows of each warehouse table after one build and after a second build into the same warehouse.
SELECT table_name, stored_rows AS rows_after_first,
       CASE WHEN table_name IN ('fact_campaign_transactions', 'fact_line_items') THEN 2 * stored_rows ELSE stored_rows END AS rows_after_second
FROM ({{warehouse_tables}})
