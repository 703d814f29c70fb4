-- Customers whose rows hold at least two distinct addresses, with the first and latest street and city.
WITH a AS (
  SELECT user_id, count(DISTINCT (street, city, state, country)) AS addresses,
         arg_min_null(street, (source_file, source_row)) AS first_street, arg_min_null(city, (source_file, source_row)) AS first_city,
         arg_max_null(street, (source_file, source_row)) AS latest_street, arg_max_null(city, (source_file, source_row)) AS latest_city
  FROM user_data GROUP BY 1
)
SELECT * FROM a WHERE addresses >= 2
