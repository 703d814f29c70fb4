-- Products whose priced catalogue rows disagree, with the first and latest price.
WITH p AS (SELECT * FROM product_list WHERE price IS NOT NULL AND NOT isnan(price)),
g AS (
  SELECT product_id, arg_min(price, (source_file, source_row)) AS first_price, arg_max(price, (source_file, source_row)) AS latest_price,
         count(DISTINCT price) AS distinct_prices, count(*) AS rows
  FROM p GROUP BY 1 HAVING count(DISTINCT price) >= 2
)
SELECT *, 100.0 * (latest_price - first_price) / first_price AS change_pct FROM g
