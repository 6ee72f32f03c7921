"""Profiling views over landed lines: what cleaning removes, per file and per
file day, groups of copies, reused order ids and late lines.

All counting is done by partially aggregated group-bys, so hot files, days or
groups of copies are combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import file_day, is_missing, midnight_utc, parse_number, parse_order_date
from tillroll.operators.clean import with_dedup_key


def _flags(lines: DataFrame) -> DataFrame:
    price = parse_number(F.col("unit_price"))
    quantity = parse_number(F.col("quantity"))
    return lines.withColumns({
        "_no_price": price.isNull(),
        "_bad_quantity": price.isNotNull() & ~F.coalesce(quantity > F.lit(0.0), F.lit(False)),
    })


def cleaning_loss_by_file(current_lines: DataFrame) -> DataFrame:
    """Per delivered file: its current lines, its distinct lines (copies
    within the file removed), and of those how many lack a price, have a
    price but no positive quantity, or are kept."""
    keyed, key_cols = with_dedup_key(current_lines)
    flagged = _flags(keyed)
    # Copies share every flag, since the flags depend only on the values that
    # define a copy; first() picks that shared value.
    distinct = flagged.groupBy("source_file", *key_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("_no_price").alias("_no_price"),
        F.first("_bad_quantity").alias("_bad_quantity"),
    )
    return (
        distinct.groupBy("source_file")
        .agg(
            F.sum("_n").alias("raw_lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_if(F.col("_no_price")).alias("no_price"),
            F.count_if(F.col("_bad_quantity")).alias("bad_quantity"),
            F.count_if(~F.col("_no_price") & ~F.col("_bad_quantity")).alias("kept"),
        )
        .select(
            "source_file",
            file_day(F.col("source_file")).alias("file_day"),
            F.col("raw_lines").cast("long"),
            F.col("distinct_lines").cast("long"),
            F.col("no_price").cast("long"),
            F.col("bad_quantity").cast("long"),
            F.col("kept").cast("long"),
        )
    )


def raw_defect_profile(current_lines: DataFrame) -> DataFrame:
    """Defect counts per file day over all feeds; repeated lines all count."""
    day = file_day(F.col("source_file"))
    price = parse_number(F.col("unit_price"))
    quantity = parse_number(F.col("quantity"))
    discount = parse_number(F.col("discount"))
    order_day = parse_order_date(F.col("order_date"))
    return (
        current_lines.select(
            day.alias("file_day"),
            is_missing(F.col("region")).alias("region_missing"),
            is_missing(F.col("unit_price")).alias("price_missing"),
            (~is_missing(F.col("unit_price")) & price.isNull()).alias("price_unparseable"),
            (quantity <= F.lit(0.0)).alias("quantity_not_positive"),
            quantity.isNull().alias("quantity_unparseable"),
            discount.isNull().alias("discount_defaulted"),
            (order_day < day).alias("late"),
        )
        .groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            *[
                F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(c)
                for c in [
                    "region_missing", "price_missing", "price_unparseable", "quantity_not_positive",
                    "quantity_unparseable", "discount_defaulted", "late",
                ]
            ],
        )
    )


def duplicate_line_groups(current_lines: DataFrame) -> DataFrame:
    """Groups of two or more exact copies (the copy rule of dedup_exact), with
    how many copies and how many distinct files each has. Distinct files are
    counted in two partial aggregations (group, file) then group, rather than
    a distinct aggregate."""
    keyed, key_cols = with_dedup_key(current_lines)
    per_file = keyed.groupBy(*key_cols, "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_file.groupBy(*key_cols)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("files"))
        .where(F.col("copies") >= 2)
        .select(
            F.col("_k_order_id").alias("order_id"),
            F.col("_k_order_date").alias("order_date"),
            F.col("_k_product").alias("product"),
            F.col("copies").cast("long"),
            F.col("files").cast("long"),
        )
    )


def order_id_reuse(current_lines: DataFrame) -> DataFrame:
    """Order ids carried by two or more distinct lines after copies are
    removed: the number of distinct lines and of all current lines."""
    keyed, key_cols = with_dedup_key(current_lines)
    groups = keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        groups.groupBy(F.col("_k_order_id").alias("order_id"))
        .agg(F.count(F.lit(1)).alias("distinct_lines"), F.sum("_n").alias("lines"))
        .where(F.col("distinct_lines") >= 2)
        .select("order_id", F.col("distinct_lines").cast("long"), F.col("lines").cast("long"))
    )


def late_lines(current_lines: DataFrame) -> DataFrame:
    """Lines that arrived in a file for a later day than their order date;
    lines whose date is not accepted are left out."""
    day = file_day(F.col("source_file"))
    order_day = parse_order_date(F.col("order_date"))
    return (
        current_lines.select(
            "order_id", "source_file", day.alias("file_day"), order_day.alias("order_date"), "landed_at"
        )
        .where(F.col("order_date") < F.col("file_day"))
        .select(
            "order_id", "source_file", "file_day", "order_date",
            F.datediff("file_day", "order_date").cast("int").alias("days_late"),
            "landed_at",
        )
    )


def delivery_timeliness(landed: DataFrame) -> DataFrame:
    """Per delivered file: its day and feed, how many times it was delivered,
    when it first landed, when its current delivery landed, and how many hours
    after the end of its file day that was.

    One partially aggregated group-by over all deliveries, redeliveries
    included; the feed is the part of the name after the file day.
    """
    day = file_day(F.col("source_file"))
    per_delivery = landed.groupBy("source_file", "landed_at").agg(F.count(F.lit(1)).alias("_lines"))
    end_of_day = midnight_utc(F.date_add(F.col("file_day"), 1))
    return (
        per_delivery.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("current_landed_at"),
            F.max_by("_lines", "landed_at").alias("current_lines"),
        )
        .withColumn("file_day", day)
        .withColumn("feed", F.regexp_extract(F.col("source_file"), r"sales_\d{4}-\d{2}-\d{2}_([^.]*)\.csv", 1))
        .withColumn(
            "hours_after_day",
            ((F.unix_micros(F.col("current_landed_at")) - F.unix_micros(end_of_day)) / F.lit(3.6e9)).cast("double"),
        )
        .select(
            "source_file", "file_day", "feed", F.col("deliveries").cast("long"), "first_landed_at",
            "current_landed_at", F.col("current_lines").cast("long"), "hours_after_day",
        )
    )
