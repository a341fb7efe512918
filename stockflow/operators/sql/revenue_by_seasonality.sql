-- Revenue per stored seasonality label.
SELECT seasonality, coalesce(sum(units_sold * price), 0)::DOUBLE AS revenue
FROM stock_obs WHERE seasonality IS NOT NULL GROUP BY ALL
