"""Reproducible generation of raw order lines, and the defects added to them.

Every value is a pure function of (seed, day, row number, field): each draw
is an xxhash64 of those, so the same parameters give the same rows whatever
the partitioning, and the executors generate any number of days in parallel
from a number range. Categories, products and regions come from the
lookup lists, joined on a drawn index.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.schemas import DEFAULT_ROWS_PER_DAY, RAW_FIELDS
from tillroll.session import stored

# Name parts for invented customer names.
FIRST_NAMES = [
    "Ada", "Bram", "Cleo", "Dax", "Edda", "Finn", "Gala", "Hugo", "Ines", "Jory",
    "Kaia", "Lars", "Mira", "Nico", "Orla", "Pim", "Quin", "Rhea", "Sten", "Tova",
    "Uma", "Vik", "Wren", "Yara",
]
LAST_NAMES = [
    "Ashby", "Brook", "Calder", "Dunmore", "Ellery", "Fairlie", "Garrow", "Holt",
    "Ingram", "Jessop", "Kettle", "Lowry", "Marsh", "Norwood", "Oakes", "Pryor",
    "Quarry", "Rowe", "Sallow", "Thorne", "Upton", "Vance", "Wilde", "Yeoman",
]

# Discounts: 0 with weight 3/7, then 0.05, 0.1, 0.15 and 0.2 with 1/7 each.
DISCOUNT_CHOICES = ["0", "0", "0", "0.05", "0.1", "0.15", "0.2"]

QUANTITY_MIN, QUANTITY_MAX = 1, 8
PRICE_MIN_CENTS, PRICE_MAX_CENTS = 500, 50000
CUSTOMER_MIN, CUSTOMER_MAX = 1000, 1200

# Defect rates of the generator's dirty data.
BLANK_REGION_RATE = 0.05
BLANK_PRICE_RATE = 0.03
ZERO_QUANTITY_RATE = 0.05
NEGATIVE_QUANTITY_RATE = 0.05

# Copies added per file: max(1, lines // DUPLICATE_DIVISOR).
DUPLICATE_DIVISOR = 50

_TWO_53 = float(2**53)


def _draw(seed: Column, *parts: Column) -> Column:
    return F.xxhash64(seed, *parts)


def _uniform(h: Column) -> Column:
    """A hash mapped to a double uniform in [0, 1)."""
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def _pick(values: list[str], h: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def _hex16(h: Column) -> Column:
    return F.lower(F.lpad(F.hex(h), 16, "0"))


def _uuid4(seed: Column, row: Column, global_row: Column) -> Column:
    """Version-4 UUID text: random bits from two draws, the version nibble 4,
    an RFC 4122 variant nibble, and the row's number in the last 48 bits so
    that ids are unique within a generated range."""
    a = _hex16(_draw(seed, row, F.lit("uuid-a")))
    b_hash = _draw(seed, row, F.lit("uuid-b"))
    b = _hex16(b_hash)
    variant = _pick(["8", "9", "a", "b"], b_hash)
    node = F.lower(F.lpad(F.hex(global_row), 12, "0"))
    return F.concat_ws(
        "-",
        F.substring(a, 1, 8),
        F.substring(a, 9, 4),
        F.concat(F.lit("4"), F.substring(a, 14, 3)),
        F.concat(variant, F.substring(b, 2, 3)),
        node,
    )


def generate_sales(
    product_catalog: DataFrame,
    sales_regions: DataFrame,
    start: str,
    end: str,
    rows: int = DEFAULT_ROWS_PER_DAY,
    seed: int | None = None,
) -> DataFrame:
    """Exactly rows clean raw lines (ten text fields) per date from start to
    end inclusive; a reversed range gives nothing.

    Per line: a version-4 UUID order id unique over the range; the date;
    customer 1000..1200 uniform; an invented name; a region uniform over the
    regions; a category uniform over the catalog's categories and a product
    uniform within it; quantity 1..8 uniform; a price uniform over 5.00 to
    500.00; discount 0 (3/7) or 0.05, 0.1, 0.15, 0.2 (1/7 each). The seed
    defaults to the date as yyyyMMdd; an explicit seed is mixed with the date.
    """
    spark = product_catalog.sparkSession
    first = _dt.date.fromisoformat(start)
    n_days = max((_dt.date.fromisoformat(end) - first).days + 1, 0)

    categories = product_catalog.select("category").distinct().withColumn(
        "_cat_idx", F.row_number().over(Window.orderBy("category")) - 1
    )
    products = product_catalog.select("category", "product").withColumn(
        "_prod_idx", F.row_number().over(Window.partitionBy("category").orderBy("product")) - 1
    )
    per_cat = products.groupBy("category").agg(F.count(F.lit(1)).alias("_n_prod"))
    categories = categories.join(per_cat, "category")
    regions = sales_regions.select("region").withColumn("_reg_idx", F.row_number().over(Window.orderBy("region")) - 1)
    n_cat = categories.count()
    n_reg = regions.count()

    day = (F.col("id") / F.lit(rows)).cast("long")
    row = F.col("id") % F.lit(rows)
    order_date = F.date_add(F.lit(first.isoformat()).cast("date"), day.cast("int"))
    ymd = F.date_format(order_date, "yyyyMMdd").cast("long")
    day_seed = ymd if seed is None else F.xxhash64(F.lit(int(seed)), ymd)

    base = spark.range(n_days * rows).select(
        F.col("id").alias("_gid"), order_date.alias("_date"), day_seed.alias("_seed"), row.alias("_row")
    )
    s, r = F.col("_seed"), F.col("_row")
    drawn = base.select(
        _uuid4(s, r, F.col("_gid")).alias("order_id"),
        F.col("_date").cast("string").alias("order_date"),
        (F.lit(CUSTOMER_MIN) + F.pmod(_draw(s, r, F.lit("customer")), F.lit(CUSTOMER_MAX - CUSTOMER_MIN + 1))).cast("string").alias("customer_id"),
        F.concat_ws(" ", _pick(FIRST_NAMES, _draw(s, r, F.lit("first"))), _pick(LAST_NAMES, _draw(s, r, F.lit("last")))).alias("customer_name"),
        F.pmod(_draw(s, r, F.lit("region")), F.lit(n_reg)).alias("_reg_idx"),
        F.pmod(_draw(s, r, F.lit("category")), F.lit(n_cat)).alias("_cat_idx"),
        _draw(s, r, F.lit("product")).alias("_prod_draw"),
        (F.lit(QUANTITY_MIN) + F.pmod(_draw(s, r, F.lit("quantity")), F.lit(QUANTITY_MAX - QUANTITY_MIN + 1))).cast("string").alias("quantity"),
        ((F.lit(PRICE_MIN_CENTS) + F.pmod(_draw(s, r, F.lit("price")), F.lit(PRICE_MAX_CENTS - PRICE_MIN_CENTS + 1))) / F.lit(100)).cast("decimal(10,2)").cast("string").alias("unit_price"),
        _pick(DISCOUNT_CHOICES, _draw(s, r, F.lit("discount"))).alias("discount"),
        F.col("_gid"),
    )
    with_cat = drawn.join(categories, "_cat_idx").withColumn("_prod_idx", F.pmod(F.col("_prod_draw"), F.col("_n_prod")).cast("int"))
    with_prod = with_cat.join(products, ["category", "_prod_idx"])
    with_reg = with_prod.join(regions, "_reg_idx")
    return with_reg.select(*RAW_FIELDS)


def inject_defects(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Dirty lines independently: region blank with probability 0.05,
    unit_price blank with 0.03, quantity '0' with 0.05 and '-1' with 0.05.
    Nothing else changes; no line is added or removed. Each draw hashes the
    seed with the line's own fields, so the result does not depend on
    partitioning."""
    fields = [F.col(c) for c in RAW_FIELDS]
    s = F.lit(int(seed))
    u_region = _uniform(F.xxhash64(s, F.lit("region"), *fields))
    u_price = _uniform(F.xxhash64(s, F.lit("price"), *fields))
    u_quantity = _uniform(F.xxhash64(s, F.lit("quantity"), *fields))
    return lines.withColumns({
        "region": F.when(u_region < F.lit(BLANK_REGION_RATE), F.lit("")).otherwise(F.col("region")),
        "unit_price": F.when(u_price < F.lit(BLANK_PRICE_RATE), F.lit("")).otherwise(F.col("unit_price")),
        "quantity": F.when(u_quantity < F.lit(ZERO_QUANTITY_RATE), F.lit("0"))
        .when(u_quantity < F.lit(ZERO_QUANTITY_RATE + NEGATIVE_QUANTITY_RATE), F.lit("-1"))
        .otherwise(F.col("quantity")),
    })


# Candidates of one file are ranked in buckets of about this many rows.
BUCKET_ROWS = 100_000


def inject_duplicates(lines: DataFrame, group: str = "source_file", seed: int = 0) -> DataFrame:
    """Append exact copies of max(1, n div 50) distinct lines of every group
    (file) of n lines, chosen uniformly without replacement, then shuffle.

    The chosen lines are the k smallest seeded hashes of the group's
    distinct lines. Only lines under a hash threshold per group are compared, set
    so that k distinct ones pass even if every line comes twice; a group where
    fewer pass keeps all its lines as candidates. So most lines are shuffled once, for
    their new order. No task ever ranks a whole group: the candidates are split into
    hash buckets of about BUCKET_ROWS rows, buckets below the one holding the k-th
    smallest hash are taken whole, and only that boundary bucket is ranked. The
    count per group is always exact.
    """
    cols = RAW_FIELDS + [group]
    s = F.lit(int(seed))
    drawn = lines.select(*cols).withColumn("_u", _uniform(F.xxhash64(s, *[F.col(c) for c in cols])))
    k = F.greatest(F.lit(1), (F.col("_n") / F.lit(DUPLICATE_DIVISOR)).cast("long"))
    threshold = F.least(F.lit(1.0), F.lit(2.0) * (k + F.lit(6.0) * F.sqrt(k) + F.lit(10.0)) / F.col("_n"))
    sizes = lines.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    first_cut = stored(sizes.select(group, k.alias("_k"), threshold.alias("_t")), "copies-per-file")
    first_counts = drawn.join(first_cut, group).where(F.col("_u") < F.col("_t")).groupBy(group).agg(F.count_distinct("_u").alias("_c"))
    cut = (
        first_cut.join(first_counts, group, "left")
        .withColumn("_t", F.when(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_k"), F.lit(1.0)).otherwise(F.col("_t")))
        .drop("_c")
    )
    cut = stored(cut, "copies-per-file")
    cand = stored(drawn.join(cut, group).where(F.col("_u") < F.col("_t")).distinct(), "copy-candidates")
    buckets_per_group = cand.groupBy(group).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(BUCKET_ROWS))).alias("_b")
    )
    cand = cand.join(buckets_per_group, group).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") / F.col("_t") * F.col("_b")), F.col("_b") - 1)
    )
    counts = cand.groupBy(group, "_bucket", "_k").agg(F.count(F.lit(1)).alias("_m"))
    # One row per (group, bucket): small, so a window per group is cheap here.
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    bounds = counts.withColumn("_upto", F.sum("_m").over(running)).withColumn("_before", F.col("_upto") - F.col("_m"))
    take = bounds.where(F.col("_before") < F.col("_k")).select(
        group, "_bucket", (F.col("_upto") <= F.col("_k")).alias("_whole"), (F.col("_k") - F.col("_before")).alias("_need")
    )
    marked = cand.join(take, [group, "_bucket"])
    whole = marked.where(F.col("_whole"))
    rank = Window.partitionBy(group, "_bucket").orderBy("_u", *RAW_FIELDS)
    partial = (
        marked.where(~F.col("_whole"))
        .withColumn("_r", F.row_number().over(rank))
        .where(F.col("_r") <= F.col("_need"))
        .drop("_r")
    )
    chosen = whole.unionByName(partial).select(*cols)
    both = lines.select(*cols).withColumn("_copy", F.lit(0)).unionByName(chosen.withColumn("_copy", F.lit(1)))
    order = F.xxhash64(s, F.lit("order"), F.col("_copy"), *[F.col(c) for c in cols])
    # Dealt out by the hash as well as sorted by it, so that copies don't stay behind the lines.
    return both.repartition(order).sortWithinPartitions(order).select(*cols)
