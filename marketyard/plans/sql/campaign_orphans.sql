-- Campaign transactions naming an unknown campaign or order; null references never dangle.
WITH t AS (
  SELECT source_file, source_row, order_id, campaign_id,
         campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaign_data WHERE campaign_id IS NOT NULL) AS unknown_campaign,
         order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_with_merchant_data) AS unknown_order
  FROM transactional_campaign_data
)
SELECT * FROM t WHERE unknown_campaign OR unknown_order
