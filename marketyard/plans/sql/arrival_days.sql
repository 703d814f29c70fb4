-- Estimated arrival as whole days and as the transaction time plus those days.
WITH p AS (
  SELECT source_file, source_row, order_id, {{timestamp_layouts}} AS ts,
         TRY_CAST(NULLIF(regexp_replace(estimated_arrival, '[^0-9]', '', 'g'), '') AS INTEGER) AS arrival_days
  FROM (SELECT *, trim(transaction_date) AS __td FROM order_data)
)
SELECT source_file, source_row, order_id, arrival_days, ts + to_days(arrival_days) AS arrival_ts FROM p
