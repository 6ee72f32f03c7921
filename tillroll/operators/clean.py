"""Cleaning: from landed order-line text to typed clean lines with revenue.

The steps run in a fixed order because the order changes results: copies are
removed first, on the raw text, so a blank region and an explicit 'Unknown'
stay two lines; numbers are parsed before the two row filters; dates are
parsed only after the filters, so a bad date on a rejected line does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (
    fail_if,
    is_missing,
    missing_to_null,
    net_revenue,
    parse_number,
    parse_order_date as parse_date_text,
)
from tillroll.operators.conform import fact_numbers
from tillroll.schemas import NUMERIC_FIELDS, RAW_FIELDS
from tillroll.session import stored


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Keep the current delivery of every landed file.

    A file redelivered under the same source_file replaces its earlier
    deliveries, so lines withdrawn in the redelivery disappear. The latest
    landed_at per file comes from a partially aggregated group-by (one row per
    file), which is written down first: Spark then knows how small it is and
    sends it to the lines, instead of shuffling all lines to it. A long list of
    files is joined by a sort-merge join, whose skewed partitions adaptive
    execution splits, so a huge file is never funnelled into one task.
    """
    latest = stored(lines.groupBy("source_file").agg(F.max("landed_at").alias("landed_at")), "latest-deliveries")
    return lines.join(latest, ["source_file", "landed_at"], "left_semi").select(*lines.columns)


def with_dedup_key(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """lines plus the columns whose equality defines an exact copy of a line,
    and their names.

    Missing values compare equal. The numeric fields compare by value when they
    parse, so '12.5' equals '12.50' and ' 4' equals '4'; adding 0.0 folds -0.0
    into 0.0. Text that does not parse compares exactly, kept apart from
    parsed numbers by living in its own key column. The columns are built in
    two projections over column references, which keeps the expressions small
    for the optimizer and lets code generation evaluate each rule once.
    """
    text = lines.withColumns({f"_k_{c}" if c not in NUMERIC_FIELDS else f"_t_{c}": missing_to_null(F.col(c)) for c in RAW_FIELDS})
    numbers = text.withColumns({f"_n_{c}": parse_number(F.col(f"_t_{c}")) for c in NUMERIC_FIELDS})
    keyed = numbers.withColumns({
        **{f"_k_{c}_n": F.col(f"_n_{c}") + F.lit(0.0) for c in NUMERIC_FIELDS},
        **{f"_k_{c}_t": F.when(F.col(f"_n_{c}").isNull(), F.col(f"_t_{c}")) for c in NUMERIC_FIELDS},
    }).drop(*[f"_n_{c}" for c in NUMERIC_FIELDS], *[f"_t_{c}" for c in NUMERIC_FIELDS])
    key_cols = []
    for c in RAW_FIELDS:
        key_cols += [f"_k_{c}_n", f"_k_{c}_t"] if c in NUMERIC_FIELDS else [f"_k_{c}"]
    return keyed, key_cols


def _number_text(n):
    """Text for a parsed number: whole values without a fraction, others in
    Spark's shortest round-trip form; parsing it again gives the same value."""
    whole = (n % F.lit(1.0) == F.lit(0.0)) & (F.abs(n) < F.lit(1e15))
    return F.when(whole, n.try_cast("long").cast("string")).otherwise(n.cast("string"))


def fields_from_dedup_key() -> list:
    """The ten raw fields rebuilt from the key columns of one group."""
    out = []
    for c in RAW_FIELDS:
        if c in NUMERIC_FIELDS:
            out.append(F.coalesce(_number_text(F.col(f"_k_{c}_n")), F.col(f"_k_{c}_t")).alias(c))
        else:
            out.append(F.col(f"_k_{c}").alias(c))
    return out


def dedup_exact(lines: DataFrame) -> DataFrame:
    """One line per group of exact copies, with missing values as null.

    Groups are formed over the ten raw fields only (source_file and landed_at
    are ignored, so a line resent in a later file is a copy). The result is a
    distinct over the key columns alone: a hash aggregate with no aggregate
    functions, partially applied on the map side, so even a huge group of
    copies collapses before the shuffle. Numeric fields come back in one
    canonical spelling of their value ('12.50' and '12.5' both as '12.5').
    """
    keyed, key_cols = with_dedup_key(lines)
    return keyed.select(*key_cols).distinct().select(*fields_from_dedup_key())


def fill_region(lines: DataFrame, fill: str = "Unknown") -> DataFrame:
    """A missing region becomes 'Unknown'; any other text stays untouched."""
    return lines.withColumn("region", F.when(is_missing(F.col("region")), F.lit(fill)).otherwise(F.col("region")))


def coerce_numeric(lines: DataFrame) -> DataFrame:
    """Parse quantity, unit_price and discount text into doubles (null when
    the text is not a plain decimal number)."""
    return lines.withColumns({c: parse_number(F.col(c)) for c in ["quantity", "unit_price", "discount"]})


def default_discount(lines: DataFrame) -> DataFrame:
    """A missing or unparseable discount becomes 0; other values stay."""
    return lines.withColumn("discount", F.coalesce(F.col("discount"), F.lit(0.0)))


def filter_priced(lines: DataFrame) -> DataFrame:
    """Keep lines whose unit price parsed; zero and negative prices stay."""
    return lines.where(F.col("unit_price").isNotNull())


def filter_positive_quantity(lines: DataFrame) -> DataFrame:
    """Keep lines whose parsed quantity is above zero (null is dropped)."""
    return lines.where(F.col("quantity") > F.lit(0.0))


def filter_priced_text(lines: DataFrame) -> DataFrame:
    """The price filter applied to landed text: keep lines whose unit_price
    parses, leaving every column as landed."""
    return lines.where(parse_number(F.col("unit_price")).isNotNull())


def filter_positive_quantity_text(lines: DataFrame) -> DataFrame:
    """The quantity filter applied to landed text: keep lines whose quantity
    parses above zero, leaving every column as landed."""
    return lines.where(parse_number(F.col("quantity")) > F.lit(0.0))


def add_net_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", net_revenue(F.col("quantity"), F.col("unit_price"), F.col("discount")))


def parse_order_date(lines: DataFrame, fail_on_invalid: bool = True) -> DataFrame:
    """order_date text becomes a date, dropping any time of day.

    Applied after the row filters. With fail_on_invalid, a remaining line
    whose date is missing or not an ISO calendar date fails the job."""
    parsed = lines.withColumn("order_date", parse_date_text(F.col("order_date")))
    if not fail_on_invalid:
        return parsed
    d = F.col("order_date")
    return parsed.withColumn("order_date", fail_if(d.isNull(), "a kept order line has a missing or invalid order_date", d))


def _whole_int(n):
    """The int value of a parsed customer number without a fraction
    ('1234.0' is 1234), else null."""
    whole = (n % F.lit(1.0) == F.lit(0.0)) & (n >= F.lit(-2147483648.0)) & (n <= F.lit(2147483647.0))
    return F.when(whole, n.try_cast("int"))


def project_sales_columns(lines: DataFrame) -> DataFrame:
    """Exactly the eleven clean columns, in fixed order and with their types."""
    return lines.select(
        F.col("order_id").cast("string"),
        F.col("order_date").cast("date"),
        F.col("customer_id").cast("int"),
        F.col("customer_name").cast("string"),
        F.col("region").cast("string"),
        F.col("category").cast("string"),
        F.col("product").cast("string"),
        F.col("quantity").cast("double"),
        F.col("unit_price").cast("double"),
        F.col("discount").cast("double"),
        F.col("revenue").cast("double"),
    )


def unloadable_lines(current_lines: DataFrame) -> DataFrame:
    """The landed lines that can't be loaded, as landed, with the first reason that
    applies and stops_run: whether cleaning or loading fails on such a line, as it
    silently drops those without a price or a positive quantity. Repeated lines stay.

    Reasons: no_price, bad_quantity, bad_date, no_category, too_large (a number that
    doesn't fit its type in the fact table)."""
    numbers = current_lines.select(F.struct(*current_lines.columns).alias("_line"), *current_lines.columns)
    numbers = numbers.transform(coerce_numeric).transform(default_discount).transform(add_net_revenue)
    too_large = F.lit(False)
    for value, kind in fact_numbers().values():
        too_large = too_large | value.try_cast(kind).isNull()
    reason = (
        F.when(F.col("unit_price").isNull(), "no_price")
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), "bad_quantity")
        .when(parse_date_text(F.col("order_date")).isNull(), "bad_date")
        .when(is_missing(F.col("category")), "no_category")
        .when(too_large, "too_large")
    )
    found = numbers.select("_line.*", reason.alias("reason")).where("reason IS NOT NULL")
    return found.withColumn("stops_run", F.col("reason").isin("bad_date", "no_category", "too_large"))


def clean_before_projection(current_lines: DataFrame, fail_on_invalid_date: bool = True) -> DataFrame:
    """All cleaning steps except the final projection.

    Copies are removed by a distinct over the copy-rule key, and every later
    step reads the key columns, which already hold the text with missing
    values as null and the parsed numbers: the region fill, the default
    discount, the two row filters, revenue, the date and the customer number.
    The result is the same as applying fill_region, coerce_numeric,
    default_discount, filter_priced, filter_positive_quantity, net revenue,
    parse_order_date and the customer-number rule in that order.
    """
    keyed, key_cols = with_dedup_key(current_lines)
    groups = keyed.select(*key_cols).distinct()
    lines = groups.select(
        F.col("_k_order_id").alias("order_id"),
        F.col("_k_order_date").alias("order_date"),
        F.col("_k_customer_id_n").alias("customer_id"),
        F.col("_k_customer_name").alias("customer_name"),
        F.coalesce(F.col("_k_region"), F.lit("Unknown")).alias("region"),
        F.col("_k_category").alias("category"),
        F.col("_k_product").alias("product"),
        F.col("_k_quantity_n").alias("quantity"),
        F.col("_k_unit_price_n").alias("unit_price"),
        F.coalesce(F.col("_k_discount_n"), F.lit(0.0)).alias("discount"),
    )
    kept = lines.where(F.col("unit_price").isNotNull() & (F.col("quantity") > F.lit(0.0)))
    priced = add_net_revenue(kept).withColumn("customer_id", _whole_int(F.col("customer_id")))
    return parse_order_date(priced, fail_on_invalid_date)


def clean_sales(current_lines: DataFrame, fail_on_invalid_date: bool = True) -> DataFrame:
    """The full cleaning transform over current landed lines.

    Missing values become null, exact copies go (across files), a missing
    region becomes 'Unknown', numbers are parsed and a missing discount is 0,
    lines without a price or without a positive quantity are dropped, net
    revenue is computed and order_date becomes a date (a kept line without a
    valid date fails the job). One lazy plan with a single shuffle, for the
    copies' removal.
    """
    return project_sales_columns(clean_before_projection(current_lines, fail_on_invalid_date))


def clean_current_sales(landed: DataFrame, fail_on_invalid_date: bool = True) -> DataFrame:
    """clean_sales over the current deliveries of a landed-lines table."""
    return clean_sales(latest_deliveries(landed), fail_on_invalid_date)

