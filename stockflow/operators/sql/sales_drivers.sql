-- Least-squares effects per category on columns centred within store, product and category, by elimination.
WITH u AS (SELECT store_id, product_id, category, units_sold::DOUBLE AS y, discount::DOUBLE AS d, holiday_promotion::DOUBLE AS p,
    competitor_pricing::DOUBLE / price::DOUBLE - 1 AS g
  FROM stock_obs WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AND units_sold IS NOT NULL
    AND discount IS NOT NULL AND competitor_pricing IS NOT NULL AND price > 0 AND holiday_promotion IN ('0', '1')),
c AS (SELECT category, y - avg(y) OVER w AS y, d - avg(d) OVER w AS d, p - avg(p) OVER w AS p, g - avg(g) OVER w AS g
  FROM u WINDOW w AS (PARTITION BY store_id, product_id, category)),
s AS (SELECT category, count(*) AS rows, sum(d*d) AS dd, sum(d*p) AS dp, sum(d*g) AS dg, sum(p*p) AS pp, sum(p*g) AS pg, sum(g*g) AS gg,
    sum(d*y) AS dy, sum(p*y) AS py, sum(g*y) AS gy FROM c GROUP BY category),
e AS (SELECT *, pp - dp*dp/dd AS p2, pg - dp*dg/dd AS pg2, py - dp*dy/dd AS py2, gg - dg*dg/dd AS g2, gy - dg*dy/dd AS gy2 FROM s),
f AS (SELECT *, (gy2 - pg2*py2/p2) / (g2 - pg2*pg2/p2) AS gap FROM e),
h AS (SELECT *, (py2 - pg2*gap) / p2 AS promotion FROM f)
SELECT category, rows, (dy - dp*promotion - dg*gap) / dd AS discount_effect, promotion AS promotion_effect, gap AS price_gap_effect FROM h
