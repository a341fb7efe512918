"""Column names, CSV headers and domains of the inventory data model."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

# The inventory fact table: one row per dated store-and-product observation.
# row_id stands in for file order; it is unique and increases with it.
STOCK_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("inventory_level", T.LongType()),
        T.StructField("units_sold", T.LongType()),
        T.StructField("units_ordered", T.LongType()),
        T.StructField("demand_forecast", MONEY),
        T.StructField("price", MONEY),
        T.StructField("discount", MONEY),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("holiday_promotion", T.StringType()),
        T.StructField("competitor_pricing", MONEY),
        T.StructField("seasonality", T.StringType()),
    ]
)

STOCK_COLUMNS = [f.name for f in STOCK_SCHEMA.fields]
OBSERVATION_COLUMNS = STOCK_COLUMNS[1:]

# The 15 CSV headers of an inventory file, in their published order, and the
# column each one maps to.
HEADER_TO_COLUMN = {
    "Date": "date",
    "Store ID": "store_id",
    "Product ID": "product_id",
    "Category": "category",
    "Region": "region",
    "Inventory Level": "inventory_level",
    "Units Sold": "units_sold",
    "Units Ordered": "units_ordered",
    "Demand Forecast": "demand_forecast",
    "Price": "price",
    "Discount": "discount",
    "Weather Condition": "weather_condition",
    "Holiday/Promotion": "holiday_promotion",
    "Competitor Pricing": "competitor_pricing",
    "Seasonality": "seasonality",
}
REQUIRED_HEADERS = list(HEADER_TO_COLUMN)
COLUMN_TO_HEADER = {c: h for h, c in HEADER_TO_COLUMN.items()}

INTEGER_COLUMNS = ["inventory_level", "units_sold", "units_ordered"]
DECIMAL_COLUMNS = ["demand_forecast", "price", "discount", "competitor_pricing"]
TEXT_COLUMNS = [
    "store_id",
    "product_id",
    "category",
    "region",
    "weather_condition",
    "holiday_promotion",
    "seasonality",
]

# Measure columns profiled by the data-profile reports, in table order.
MEASURE_COLUMNS = [
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "competitor_pricing",
]

# Field values that mean "missing" in published CSV snapshots (pandas' usual
# null markers); they are compared after trimming surrounding white space.
MISSING_TOKENS = ["NA", "N/A", "n/a", "null", "NaN", "None"]

# Vendors a purchase order may name; matched exactly, case and spaces included.
ALLOWED_VENDORS = [
    "Vendor A",
    "Vendor B",
    "Vendor C",
    "Preferred Supplier",
    "Local Supplier",
]

# Report defaults.
DEFAULT_REORDER_POINT = 100
DEFAULT_SAFETY_STOCK = 45
DEFAULT_DELIVERY_DAYS = 7
DEFAULT_WINDOW_DAYS = 30  # the default chart range is [latest - 30 days, latest]
DEFAULT_CHANGE_LOW_THRESHOLD = 10
DEFAULT_CACHE_TTL_SECONDS = 3600

ORDER_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_on", T.DateType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("special_instructions", T.StringType()),
    ]
)

ORDER_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("special_instructions", T.StringType()),
        T.StructField("current_inventory", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]
)
ORDER_HISTORY_COLUMNS = [f.name for f in ORDER_HISTORY_SCHEMA.fields]

IN_TRANSIT_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("delivery_date", T.DateType()),
        T.StructField("shipped_at", T.TimestampType()),
        T.StructField("carrier", T.StringType()),
        T.StructField("tracking_ref", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)

# Raw snapshot lines: every field as text, named like the typed columns.
SNAPSHOT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS]
)

SNAPSHOT_ROW_COLUMNS = ["snapshot_id", "line_no"] + OBSERVATION_COLUMNS
