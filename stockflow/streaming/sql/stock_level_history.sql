-- Runs of successive accepted snapshots in which a store holds the same level of a product.
WITH a AS (SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) AS place, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS next_id
  FROM (SELECT DISTINCT snapshot_id FROM snapshot_manifest WHERE list_has_all(header, ['Date', 'Store ID', 'Product ID', 'Category', 'Region',
    'Inventory Level', 'Units Sold', 'Units Ordered', 'Demand Forecast', 'Price', 'Discount', 'Weather Condition', 'Holiday/Promotion',
    'Competitor Pricing', 'Seasonality']))),
t AS (SELECT snapshot_id, line_no, store_id, product_id, trim(inventory_level, e' \t\n\r\f\x0b') AS level FROM snapshot_lines
  WHERE trim(store_id, e' \t\n\r\f\x0b') NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NaN', 'None')
    AND trim(product_id, e' \t\n\r\f\x0b') NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NaN', 'None')),
p AS (SELECT snapshot_id, store_id, product_id,
    CASE WHEN regexp_full_match(level, '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(level, '\.0+$', '') AS BIGINT) END AS level
  FROM t QUALIFY row_number() OVER (PARTITION BY snapshot_id, store_id, product_id ORDER BY line_no DESC) = 1),
g AS (SELECT p.*, place, next_id, place - row_number() OVER (PARTITION BY store_id, product_id, level ORDER BY place) AS run FROM p JOIN a USING (snapshot_id))
SELECT store_id, product_id, min(snapshot_id) AS from_snapshot, arg_max_null(next_id, place) AS to_snapshot, level AS inventory_level
FROM g GROUP BY store_id, product_id, level, run
