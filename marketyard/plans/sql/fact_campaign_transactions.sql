-- Campaign transactions that reference known orders and loadable campaigns, numbered in source order.
WITH camp AS (
  SELECT DISTINCT campaign_id FROM (
    SELECT campaign_id, regexp_replace(discount, '[^0-9.]', '', 'g') AS kept FROM campaign_data
  ) WHERE campaign_id IS NOT NULL AND COALESCE(
    CASE WHEN regexp_full_match(kept, '[0-9]*\.?[0-9]*') AND regexp_matches(kept, '[0-9]') THEN TRY_CAST(kept AS DOUBLE) END <= 999.99, TRUE)
), t AS (
  SELECT *, trim(transaction_date) AS td FROM transactional_campaign_data x
  WHERE (x.order_id IS NULL OR x.order_id IN (SELECT order_id FROM order_with_merchant_data))
    AND (x.campaign_id IS NULL OR x.campaign_id IN (SELECT campaign_id FROM camp))
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(td, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(td, '%Y-%m-%dT%H:%M:%S')
         WHEN regexp_full_match(td, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(td, '%Y-%m-%d')
         WHEN regexp_full_match(td, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(td, '%m/%d/%Y') END AS ts,
    TRY_CAST(NULLIF(regexp_replace(estimated_arrival, '[^0-9]', '', 'g'), '') AS INTEGER) AS days
  FROM t
)
SELECT row_number() OVER (ORDER BY source_file, source_row) AS transaction_id, order_id, campaign_id,
       ts AS transaction_date, ts + to_days(days) AS estimated_arrival,
       COALESCE(lower(trim(availed)) IN ('true', 't', 'yes', 'y', '1'), FALSE) AS availed
FROM p
