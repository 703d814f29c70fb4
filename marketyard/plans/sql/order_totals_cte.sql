SELECT order_id, count(*) AS lines, sum(quantity) AS units, sum(price * quantity) AS revenue,
       count(price * quantity) AS priced_lines
FROM ({{fact_line_items}}) GROUP BY order_id
