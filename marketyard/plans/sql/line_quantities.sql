-- Quantity text of each price row as the integer of its ASCII digits.
SELECT source_file, source_row, quantity AS quantity_text,
       TRY_CAST(NULLIF(regexp_replace(quantity, '[^0-9]', '', 'g'), '') AS INTEGER) AS quantity
FROM line_item_data_prices
