-- Per order: rows of each feed, pairs from joining on the order alone, and positional pairs.
WITH p AS (SELECT order_id, count(*) AS n FROM line_item_data_prices GROUP BY 1),
q AS (SELECT order_id, count(*) AS n FROM line_item_data_products GROUP BY 1)
SELECT COALESCE(p.order_id, q.order_id) AS order_id, COALESCE(p.n, 0) AS price_rows, COALESCE(q.n, 0) AS product_rows,
       COALESCE(p.n, 0) * COALESCE(q.n, 0) AS cross_pairs, COALESCE(p.n, 0) AS positional_pairs
FROM p FULL OUTER JOIN q ON p.order_id = q.order_id
