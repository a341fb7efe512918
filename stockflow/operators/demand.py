"""What products earn, how steady their demand is, and what moves it."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import revenue

#: Share of revenue, in percent, held by the products before the first of class B and C.
VALUE_LIMITS = (80, 95)
#: Greatest variation of monthly demand in class X and Y.
DEMAND_LIMITS = (0.5, 1.0)


def _revenue_before(products: DataFrame) -> DataFrame:
    """Adds what all products with more revenue earn together, ties in order of product_id.

    Products are sorted over many tasks. Each adds up its own part and starts
    with the total of the parts before it.
    """
    # Written once, so that the totals belong to the same parts.
    ranged = products.repartitionByRange(F.desc("revenue"), "product_id").withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part").agg(F.sum("revenue").alias("total")).select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("parts_before"))
    inside = Window.partitionBy("part").orderBy(F.desc("revenue"), "product_id").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    return ranged.join(F.broadcast(totals), "part").withColumn("before", F.col("parts_before") + F.coalesce(F.sum("revenue").over(inside), F.lit(0))).drop("part", "parts_before")


def product_classes(stock: DataFrame) -> DataFrame:
    """Value class (A, B, C) and demand class (X, Y, Z) of every product.

    A product is in class A while the products above it hold less than 80 % of
    all revenue, in B up to 95 %, else in C. The demand class is set by the
    spread of its monthly units around their mean, months without sales
    included. Sums stay exact, so a product on a border never flips.
    """
    rows = stock.where("product_id is not null")
    month = F.trunc("date", "month")
    months = stock.select((F.months_between(F.trunc(F.max("date"), "month"), F.trunc(F.min("date"), "month")) + 1).cast("bigint")).scalar()
    per_month = rows.groupBy("product_id", month.alias("month")).agg(F.sum(revenue()).alias("revenue"), F.sum("units_sold").alias("units"))
    units = F.when(F.col("month").isNotNull(), F.col("units")).cast("decimal(19,0)")
    products = per_month.groupBy("product_id").agg(
        F.coalesce(F.sum("revenue").cast("decimal(38,6)"), F.lit(0)).alias("revenue"),
        F.sum(units).cast("decimal(19,0)").alias("total"),
        F.sum((units * units).cast("decimal(38,0)")).alias("squares"),
    )
    spread = F.sqrt((months * F.col("squares") - F.col("total") * F.col("total")).cast("double"))
    products = products.withColumn("variation", F.when(F.col("total") > 0, spread / F.col("total").cast("double")))
    ranked = _revenue_before(products)
    everything = ranked.select(F.sum(F.when(F.col("revenue") > 0, F.col("revenue")))).scalar()
    below = lambda percent: F.col("before") * 100 < everything * percent
    value_class = F.when(F.col("revenue") <= 0, "C").when(below(VALUE_LIMITS[0]), "A").when(below(VALUE_LIMITS[1]), "B").otherwise("C")
    demand_class = F.when(F.col("variation") <= DEMAND_LIMITS[0], "X").when(F.col("variation") <= DEMAND_LIMITS[1], "Y").otherwise("Z")
    return ranked.select("product_id", F.col("revenue").cast("double").alias("revenue"), value_class.alias("value_class"), "variation", demand_class.alias("demand_class"))


DRIVERS = ("discount", "promotion", "price_gap")
#: Drivers whose correlations have a smaller determinant than this can't be told apart.
SINGULAR = 1e-10


def _determinant(rows: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = rows
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def sales_drivers(stock: DataFrame) -> DataFrame:
    """Least-squares effects of discount, promotion and price gap on the units sold, per category.

    Each store and product is compared with its own mean only, so busy stores
    don't distort the result. One pass gathers how the columns vary together
    within each of them; a category's three equations come from their sums.
    Effects are null where the data can't tell the drivers apart.
    """
    used = stock.dropna(subset=["store_id", "product_id", "category", "units_sold", "discount", "competitor_pricing"])
    used = used.where((F.col("price") > 0) & F.col("holiday_promotion").isin("0", "1")).select(
        "store_id",
        "product_id",
        "category",
        F.col("units_sold").cast("double").alias("units"),
        F.col("discount").cast("double").alias("discount"),
        F.col("holiday_promotion").cast("double").alias("promotion"),
        # Divided as decimals: equal ratios are then equal numbers, and a constant gap has no spread.
        (F.try_divide("competitor_pricing", "price").cast("double") - 1).alias("price_gap"),
    )
    pairs = [*combinations_with_replacement(DRIVERS, 2), *((driver, "units") for driver in DRIVERS)]
    within = used.groupBy("store_id", "product_id", "category").agg(F.count("*").alias("rows"), *(F.covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs))
    sums = within.groupBy("category").agg(F.sum("rows").alias("rows"), *(F.sum(F.col("rows") * F.col(f"{a}_{b}")).alias(f"{a}_{b}") for a, b in pairs))
    spread = {driver: F.sqrt(f"{driver}_{driver}") for driver in DRIVERS}
    varied = F.least(*spread.values()) > 0
    sums = sums.select(
        "category",
        "rows",
        *(F.when(varied, F.col(f"{a}_{b}") / (spread[a] * spread.get(b, F.lit(1.0)))).alias(f"{a}_{b}") for a, b in pairs),
        *(spread[driver].alias(f"{driver}_spread") for driver in DRIVERS),
    )
    equations = [[F.col("_".join(sorted((a, b), key=DRIVERS.index))) for b in DRIVERS] for a in DRIVERS]
    whole = _determinant(equations)

    def effect(at: int) -> Column:
        replaced = [[F.col(f"{a}_units") if i == at else cell for i, cell in enumerate(row)] for a, row in zip(DRIVERS, equations, strict=True)]
        return F.when(whole > SINGULAR, _determinant(replaced) / whole / F.col(f"{DRIVERS[at]}_spread")).alias(f"{DRIVERS[at]}_effect")

    return sums.select("category", "rows", *(effect(i) for i in range(len(DRIVERS))))
