-- Row count, column names in table order, first and last date.
SELECT count(*)::BIGINT AS row_count,
       ['row_id', 'date', 'store_id', 'product_id', 'category', 'region', 'inventory_level', 'units_sold',
        'units_ordered', 'demand_forecast', 'price', 'discount', 'weather_condition', 'holiday_promotion',
        'competitor_pricing', 'seasonality'] AS columns,
       min(date) AS first_date, max(date) AS last_date
FROM stock_obs
