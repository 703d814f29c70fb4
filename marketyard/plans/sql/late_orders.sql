-- Order rows whose own month is earlier than the export month in the file name.
WITH p AS (
  SELECT source_file, source_row, order_id,
         date_trunc('month', {{timestamp_layouts}})::DATE AS event_month,
         make_date(CAST(regexp_extract(source_file, 'order_data_([0-9]{4})_([0-9]{2})_', 1) AS INTEGER),
                   CAST(regexp_extract(source_file, 'order_data_([0-9]{4})_([0-9]{2})_', 2) AS INTEGER), 1) AS export_month
  FROM (SELECT *, trim(transaction_date) AS __td FROM order_data)
)
SELECT *, CAST(date_diff('month', event_month, export_month) AS INTEGER) AS months_late FROM p
WHERE date_diff('month', event_month, export_month) >= 1
