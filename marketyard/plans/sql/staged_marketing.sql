-- Rows staged for campaigns and campaign transactions.
SELECT 'campaign_data' AS staged_table, (SELECT count(*) FROM campaign_data) AS rows
UNION ALL SELECT 'transactional_campaign_data', (SELECT count(*) FROM transactional_campaign_data)
