-- Campaign rows the campaign dimension cannot hold, with the reason.
WITH d AS (SELECT *, regexp_replace(discount, '[^0-9.]', '', 'g') AS kept FROM campaign_data),
p AS (
  SELECT *, CASE WHEN regexp_full_match(kept, '[0-9]*\.?[0-9]*') AND regexp_matches(kept, '[0-9]') THEN TRY_CAST(kept AS DOUBLE) END AS points
  FROM d
)
SELECT source_file, source_row, campaign_id, discount,
       CASE WHEN campaign_id IS NULL THEN 'null_key' ELSE 'discount_overflow' END AS reason
FROM p WHERE campaign_id IS NULL OR points > 999.99
