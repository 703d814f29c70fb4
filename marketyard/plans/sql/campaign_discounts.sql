-- Discount text as percentage points, and whether decimal(5,2) can hold it.
WITH d AS (SELECT *, regexp_replace(discount, '[^0-9.]', '', 'g') AS kept FROM campaign_data),
p AS (
  SELECT *, CASE WHEN regexp_full_match(kept, '[0-9]*\.?[0-9]*') AND regexp_matches(kept, '[0-9]') THEN TRY_CAST(kept AS DOUBLE) END AS points
  FROM d
)
SELECT source_file, source_row, discount AS discount_text, points AS discount, COALESCE(points <= 999.99, TRUE) AS fits FROM p
