-- Line prices as decimal(10,2), rounded half up on the shortest text of the double; NaN as null.
SELECT source_file, source_row, price AS price_in,
       CAST(CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS VARCHAR) AS DECIMAL(10, 2)) AS price
FROM line_item_data_prices
