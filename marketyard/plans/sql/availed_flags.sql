-- Availed text read strictly (true, t, yes, y, 1) and by plain truthiness (any non-empty text).
SELECT source_file, source_row, availed AS availed_text,
       COALESCE(lower(trim(availed)) IN ('true', 't', 'yes', 'y', '1'), FALSE) AS availed,
       COALESCE(length(availed) > 0, FALSE) AS availed_truthy
FROM transactional_campaign_data
