-- The campaign dimension: discount in percentage points; null keys and discounts above 999.99 are skipped.
WITH d AS (
  SELECT *, regexp_replace(discount, '[^0-9.]', '', 'g') AS kept FROM campaign_data
), p AS (
  SELECT *, CASE WHEN regexp_full_match(kept, '[0-9]*\.?[0-9]*') AND regexp_matches(kept, '[0-9]') THEN TRY_CAST(kept AS DOUBLE) END AS points FROM d
)
SELECT campaign_id, campaign_name, campaign_description, CAST(CAST(points AS VARCHAR) AS DECIMAL(5, 2)) AS discount
FROM p WHERE campaign_id IS NOT NULL AND (points IS NULL OR points <= 999.99)
QUALIFY row_number() OVER (PARTITION BY campaign_id ORDER BY source_file DESC, source_row DESC) = 1
