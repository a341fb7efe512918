-- Latest date and its long label, row count, and span in days.
SELECT max(date) AS latest_date, strftime(max(date), '%B %-d, %Y') AS latest_label,
       count(*)::BIGINT AS row_count, CAST(max(date) - min(date) AS INTEGER) AS span_days
FROM stock_obs
