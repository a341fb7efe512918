-- Revenue per daily period and category over the default range.
SELECT date, category, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue FROM stock_obs
  WHERE category IS NOT NULL AND date BETWEEN (SELECT max(date) FROM stock_obs) - 30 AND (SELECT max(date) FROM stock_obs)
  GROUP BY ALL
