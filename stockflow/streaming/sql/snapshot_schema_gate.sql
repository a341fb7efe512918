-- Per distinct snapshot: accepted when its header holds all 15 required names; the names it lacks.
WITH g AS (SELECT DISTINCT snapshot_id, published_at,
         list_filter(['Date', 'Store ID', 'Product ID', 'Category', 'Region', 'Inventory Level', 'Units Sold',
                      'Units Ordered', 'Demand Forecast', 'Price', 'Discount', 'Weather Condition',
                      'Holiday/Promotion', 'Competitor Pricing', 'Seasonality'],
                     lambda h: NOT coalesce(list_contains(header, h), false)) AS missing
  FROM snapshot_manifest)
SELECT snapshot_id, published_at, len(missing) = 0 AS accepted, missing FROM g
