"""Column lists and Spark schemas of the datasets the warehouse handles."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fields of a delivered order-line file, in file order.
RAW_FIELDS = [
    "order_id", "order_date", "customer_id", "customer_name", "region",
    "category", "product", "quantity", "unit_price", "discount",
]

# Landed lines also carry where and when they arrived.
LANDED_COLUMNS = RAW_FIELDS + ["source_file", "landed_at"]

# Text values that mean "missing" in a delivered file, as pandas' CSV reader
# treats them by default; the empty string is missing as well.
NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
]

# Fields compared by numeric value when deduplicating.
NUMERIC_FIELDS = ["customer_id", "quantity", "unit_price", "discount"]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_FIELDS])

LANDED_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("source_file", T.StringType()), T.StructField("landed_at", T.TimestampType())]
)

CLEAN_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
])
CLEAN_COLUMNS = CLEAN_SCHEMA.fieldNames()

FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.DateType(), nullable=False),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("discount", T.DecimalType(4, 2)),
    T.StructField("revenue", T.DecimalType(12, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])
FACT_COLUMNS = FACT_SCHEMA.fieldNames()

# Rollup measures are wider than 32-bit counts and NUMERIC(14,2) so that they
# cannot overflow at scale; decimal(22,2) is Spark's type for a sum of
# decimal(12,2).
AGG_DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
])
AGG_DAILY_COLUMNS = AGG_DAILY_SCHEMA.fieldNames()
AGG_DAILY_KEY = ["order_date", "region", "category"]

TOTAL_DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("region", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
])
TOTAL_DAILY_COLUMNS = TOTAL_DAILY_SCHEMA.fieldNames()
TOTAL_DAILY_KEY = ["order_date", "region"]

MONEY = T.DecimalType(22, 2)

DEFAULT_ROWS_PER_DAY = 400
MIN_ROWS_PER_DAY = 100
