-- The highest accepted snapshot's lines if published less than an hour before the latest announcement.
WITH g AS (SELECT DISTINCT snapshot_id, published_at,
         list_filter(['Date', 'Store ID', 'Product ID', 'Category', 'Region', 'Inventory Level', 'Units Sold',
                      'Units Ordered', 'Demand Forecast', 'Price', 'Discount', 'Weather Condition',
                      'Holiday/Promotion', 'Competitor Pricing', 'Seasonality'],
                     lambda h: NOT coalesce(list_contains(header, h), false)) AS missing
  FROM snapshot_manifest),
t AS (SELECT l.snapshot_id, l.line_no,
  CASE WHEN regexp_full_match(trim(CASE WHEN date IS NULL OR trim(date, e' \t\n\r\f\x0b') = '' OR trim(date, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE date END, e' \t\n\r\f\x0b'), '([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?')
            THEN CAST(try_strptime(substr(trim(date, e' \t\n\r\f\x0b'), 1, 10), '%Y-%m-%d') AS DATE) END AS date,
  CASE WHEN store_id IS NULL OR trim(store_id, e' \t\n\r\f\x0b') = '' OR trim(store_id, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE store_id END AS store_id, CASE WHEN product_id IS NULL OR trim(product_id, e' \t\n\r\f\x0b') = '' OR trim(product_id, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE product_id END AS product_id, CASE WHEN category IS NULL OR trim(category, e' \t\n\r\f\x0b') = '' OR trim(category, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE category END AS category, CASE WHEN region IS NULL OR trim(region, e' \t\n\r\f\x0b') = '' OR trim(region, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE region END AS region,
  CASE WHEN regexp_full_match(trim(CASE WHEN inventory_level IS NULL OR trim(inventory_level, e' \t\n\r\f\x0b') = '' OR trim(inventory_level, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE inventory_level END, e' \t\n\r\f\x0b'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(inventory_level, e' \t\n\r\f\x0b'), '\.0+$', '') AS BIGINT) END AS inventory_level, CASE WHEN regexp_full_match(trim(CASE WHEN units_sold IS NULL OR trim(units_sold, e' \t\n\r\f\x0b') = '' OR trim(units_sold, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE units_sold END, e' \t\n\r\f\x0b'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(units_sold, e' \t\n\r\f\x0b'), '\.0+$', '') AS BIGINT) END AS units_sold, CASE WHEN regexp_full_match(trim(CASE WHEN units_ordered IS NULL OR trim(units_ordered, e' \t\n\r\f\x0b') = '' OR trim(units_ordered, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE units_ordered END, e' \t\n\r\f\x0b'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(trim(units_ordered, e' \t\n\r\f\x0b'), '\.0+$', '') AS BIGINT) END AS units_ordered,
  CASE WHEN regexp_full_match(trim(CASE WHEN demand_forecast IS NULL OR trim(demand_forecast, e' \t\n\r\f\x0b') = '' OR trim(demand_forecast, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE demand_forecast END, e' \t\n\r\f\x0b'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(demand_forecast, e' \t\n\r\f\x0b') AS DECIMAL(18,6)) END AS demand_forecast, CASE WHEN regexp_full_match(trim(CASE WHEN price IS NULL OR trim(price, e' \t\n\r\f\x0b') = '' OR trim(price, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE price END, e' \t\n\r\f\x0b'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(price, e' \t\n\r\f\x0b') AS DECIMAL(18,6)) END AS price, CASE WHEN regexp_full_match(trim(CASE WHEN discount IS NULL OR trim(discount, e' \t\n\r\f\x0b') = '' OR trim(discount, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE discount END, e' \t\n\r\f\x0b'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(discount, e' \t\n\r\f\x0b') AS DECIMAL(18,6)) END AS discount,
  CASE WHEN weather_condition IS NULL OR trim(weather_condition, e' \t\n\r\f\x0b') = '' OR trim(weather_condition, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE weather_condition END AS weather_condition, CASE WHEN holiday_promotion IS NULL OR trim(holiday_promotion, e' \t\n\r\f\x0b') = '' OR trim(holiday_promotion, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE holiday_promotion END AS holiday_promotion,
  CASE WHEN regexp_full_match(trim(CASE WHEN competitor_pricing IS NULL OR trim(competitor_pricing, e' \t\n\r\f\x0b') = '' OR trim(competitor_pricing, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE competitor_pricing END, e' \t\n\r\f\x0b'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(trim(competitor_pricing, e' \t\n\r\f\x0b') AS DECIMAL(18,6)) END AS competitor_pricing,
  CASE WHEN seasonality IS NULL OR trim(seasonality, e' \t\n\r\f\x0b') = '' OR trim(seasonality, e' \t\n\r\f\x0b') IN ('NA', 'N/A', 'n/a', 'null', 'NaN', 'None') THEN NULL ELSE seasonality END AS seasonality
  FROM snapshot_lines l WHERE l.snapshot_id IN (SELECT snapshot_id FROM g WHERE len(missing) = 0)),
l AS (SELECT snapshot_id, published_at FROM g WHERE len(missing) = 0 ORDER BY snapshot_id DESC LIMIT 1)
SELECT t.* FROM t JOIN l USING (snapshot_id)
WHERE l.published_at + INTERVAL 3600 SECOND > (SELECT max(published_at) FROM snapshot_manifest)
