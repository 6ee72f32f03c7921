"""Reference SQL (DuckDB dialect) stating what the jobs of jobs.py return,
over the input tables registered as views under their names.

The statements are written independently of the Spark code, from the rules
in the job docstrings, and tests compare each job with its statement. Jobs
whose output carries a fresh load time or generated data have none.
"""

# Text values that mean "missing", plus the empty string.
_NA = (
    "('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)
_NUMBER = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_DATE = r"(\d{4}-\d{2}-\d{2})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?)?"


def _missing(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {_NA} THEN NULL ELSE {c} END)"


def _num(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_NUMBER}') "
        f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END)"
    )


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '{_DATE}') "
        f"THEN TRY_CAST(regexp_extract({c}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) END)"
    )


def _file_day(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, 'sales_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS DATE)"


_CURRENT = """current_lines AS (
  SELECT r.* FROM order_lines_raw r
  JOIN (SELECT source_file AS sf, max(landed_at) AS latest FROM order_lines_raw GROUP BY source_file) l
    ON r.source_file = l.sf AND r.landed_at = l.latest
)"""

_KEYS = ",\n    ".join(
    [f"{_missing(c)} AS {c}" for c in ("order_id", "order_date", "customer_name", "region", "category", "product")]
    + [
        part
        for c in ("customer_id", "quantity", "unit_price", "discount")
        for part in (
            f"{_num(_missing(c))} + 0.0 AS {c}_n",
            f"CASE WHEN {_num(_missing(c))} IS NULL THEN {_missing(c)} END AS {c}_t",
        )
    ]
)

_DEDUPED = f"""deduped AS (
  SELECT DISTINCT
    {_KEYS}
  FROM current_lines
)"""

_CLEAN = """kept AS (
  SELECT order_id, order_date AS order_date_text, customer_id_n AS cid, customer_name,
         COALESCE(region, 'Unknown') AS region, category, product,
         quantity_n AS quantity, unit_price_n AS unit_price, COALESCE(discount_n, 0.0) AS discount
  FROM deduped
  WHERE unit_price_n IS NOT NULL AND quantity_n > 0
),
clean AS (
  SELECT order_id, """ + _date("order_date_text") + """ AS order_date,
         CASE WHEN cid % 1 = 0 AND cid BETWEEN -2147483648 AND 2147483647 THEN CAST(cid AS INTEGER) END AS customer_id,
         customer_name, region, category, product, quantity, unit_price, discount,
         round_even(quantity * unit_price * (1 - discount) * 100, 0) / 100 AS revenue
  FROM kept
),
conformed AS (
  SELECT order_id, order_date, customer_id, customer_name, region, category, product,
         CAST(round(quantity) AS INTEGER) AS quantity,
         CAST(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price,
         CAST(round(discount, 2) AS DECIMAL(4,2)) AS discount,
         CAST(revenue AS DECIMAL(12,2)) AS revenue
  FROM clean
)"""

_CLEANED = "WITH " + ",\n".join([_CURRENT, _DEDUPED, _CLEAN])


def _cleaned_at(condition: str) -> str:
    """Clean lines of the deliveries that fit a condition on replaced_at, the time of
    the file's next delivery, and sale_day."""
    periods = f"""current_lines AS (
  SELECT * FROM (
    SELECT r.*, {_date('order_date')} AS sale_day, replaced_at FROM order_lines_raw r JOIN (
      SELECT source_file AS sf, landed_at AS la, lead(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS replaced_at
      FROM (SELECT DISTINCT source_file, landed_at FROM order_lines_raw)
    ) d ON r.source_file = d.sf AND r.landed_at = d.la
  ) WHERE {condition}
)"""
    return "WITH " + ",\n".join([periods, _DEDUPED, _CLEAN])


def _agg(source: str, keys: str) -> str:
    return (
        f"SELECT {keys}, CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units, "
        f"CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM {source} GROUP BY {keys}"
    )


_LANDED = "order_id, order_date, customer_id, customer_name, region, category, product, quantity, unit_price, discount, source_file, landed_at"
_FACT = "order_id, order_date, customer_id, customer_name, region, category, product, quantity, unit_price, discount, revenue, loaded_at"
_CLEAN_COLS = "order_id, order_date, customer_id, customer_name, region, category, product, quantity, unit_price, discount, revenue"

LATEST_DELIVERIES = f"WITH {_CURRENT} SELECT {_LANDED} FROM current_lines"

FILL_REGION = f"""WITH {_CURRENT}
SELECT order_id, CASE WHEN {_missing('region')} IS NULL THEN 'Unknown' ELSE region END AS region FROM current_lines"""

COERCE_NUMERIC = f"""WITH {_CURRENT}
SELECT order_id, {_num('quantity')} AS quantity, {_num('unit_price')} AS unit_price, {_num('discount')} AS discount
FROM current_lines"""

DEFAULT_DISCOUNT = f"WITH {_CURRENT} SELECT order_id, COALESCE({_num('discount')}, 0.0) AS discount FROM current_lines"

FILTER_PRICED = f"WITH {_CURRENT} SELECT {_LANDED} FROM current_lines WHERE {_num('unit_price')} IS NOT NULL"

FILTER_POSITIVE_QUANTITY = f"WITH {_CURRENT} SELECT {_LANDED} FROM current_lines WHERE {_num('quantity')} > 0"

_KEPT_LINES = f"""WITH {_CURRENT},
parsed AS (
  SELECT order_id, order_date, {_num('quantity')} AS q, {_num('unit_price')} AS p, COALESCE({_num('discount')}, 0.0) AS d
  FROM current_lines
)"""

NET_REVENUE = _KEPT_LINES + """
SELECT order_id, q AS quantity, p AS unit_price, d AS discount, round_even(q * p * (1 - d) * 100, 0) / 100 AS revenue
FROM parsed WHERE p IS NOT NULL AND q > 0"""

PARSE_ORDER_DATE = _KEPT_LINES + f"""
SELECT order_id, {_date('order_date')} AS order_date FROM parsed WHERE p IS NOT NULL AND q > 0"""

CLEAN_SALES = _CLEANED + f"\nSELECT {_CLEAN_COLS} FROM clean"

DAILY_SALES_FROM_RAW = _CLEANED + "\n" + _agg("conformed", "order_date, region, category")

APPROX_TOP_PRODUCTS = _CLEANED + """
SELECT product, CAST(sum(quantity) AS BIGINT) AS units_estimate FROM conformed
WHERE product IS NOT NULL GROUP BY product ORDER BY units_estimate DESC, product LIMIT 10"""

ROWS_LOADED_PER_DAY = _CLEANED + """,
days AS (SELECT CAST(d AS DATE) AS order_date FROM range(DATE '2026-01-01', DATE '2026-06-30' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
counts AS (SELECT order_date, count(*) AS n FROM clean GROUP BY order_date)
SELECT days.order_date, CAST(COALESCE(n, 0) AS BIGINT) AS rows_loaded, COALESCE(n, 0) = 0 AS failed
FROM days LEFT JOIN counts USING (order_date)"""

CHECK_CONSTRAINTS = _CLEANED + """,
agg AS (""" + _agg("conformed", "order_date, region, category") + """),
total AS (""" + _agg("conformed", "order_date, region") + """)
SELECT 'fact_date_not_null' AS check_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS violations FROM conformed
UNION ALL SELECT 'agg_key_not_null', CAST(count(*) FILTER (WHERE order_date IS NULL OR region IS NULL OR category IS NULL) AS BIGINT) FROM agg
UNION ALL SELECT 'agg_key_unique', CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM agg GROUP BY order_date, region, category HAVING count(*) > 1)
UNION ALL SELECT 'total_key_not_null', CAST(count(*) FILTER (WHERE order_date IS NULL OR region IS NULL) AS BIGINT) FROM total
UNION ALL SELECT 'total_key_unique', CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM total GROUP BY order_date, region HAVING count(*) > 1)"""

_WITH_KEYS = f"""WITH {_CURRENT},
keyed AS (
  SELECT source_file, {_KEYS}
  FROM current_lines
)"""

CLEANING_LOSS_BY_FILE = _WITH_KEYS + """,
per_file AS (
  SELECT source_file, count(*) AS raw_lines FROM keyed GROUP BY source_file
),
distinct_lines AS (SELECT DISTINCT * FROM keyed)
SELECT d.source_file, """ + _file_day("d.source_file") + """ AS file_day,
       CAST(max(p.raw_lines) AS BIGINT) AS raw_lines,
       CAST(count(*) AS BIGINT) AS distinct_lines,
       CAST(count(*) FILTER (WHERE unit_price_n IS NULL) AS BIGINT) AS no_price,
       CAST(count(*) FILTER (WHERE unit_price_n IS NOT NULL AND NOT COALESCE(quantity_n > 0, false)) AS BIGINT) AS bad_quantity,
       CAST(count(*) FILTER (WHERE unit_price_n IS NOT NULL AND quantity_n > 0) AS BIGINT) AS kept
FROM distinct_lines d JOIN per_file p USING (source_file)
GROUP BY d.source_file"""

RAW_DEFECT_PROFILE = f"""WITH {_CURRENT}
SELECT {_file_day('source_file')} AS file_day,
  CAST(count(*) AS BIGINT) AS lines,
  CAST(count(*) FILTER (WHERE {_missing('region')} IS NULL) AS BIGINT) AS region_missing,
  CAST(count(*) FILTER (WHERE {_missing('unit_price')} IS NULL) AS BIGINT) AS price_missing,
  CAST(count(*) FILTER (WHERE {_missing('unit_price')} IS NOT NULL AND {_num('unit_price')} IS NULL) AS BIGINT) AS price_unparseable,
  CAST(count(*) FILTER (WHERE {_num('quantity')} <= 0) AS BIGINT) AS quantity_not_positive,
  CAST(count(*) FILTER (WHERE {_num('quantity')} IS NULL) AS BIGINT) AS quantity_unparseable,
  CAST(count(*) FILTER (WHERE {_num('discount')} IS NULL) AS BIGINT) AS discount_defaulted,
  CAST(count(*) FILTER (WHERE {_date('order_date')} < {_file_day('source_file')}) AS BIGINT) AS late
FROM current_lines GROUP BY 1"""

DUPLICATE_LINE_GROUPS = _WITH_KEYS + """
SELECT order_id, order_date, product, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files
FROM keyed
GROUP BY order_id, order_date, customer_name, region, category, product,
         customer_id_n, customer_id_t, quantity_n, quantity_t, unit_price_n, unit_price_t, discount_n, discount_t
HAVING count(*) >= 2"""

ORDER_ID_REUSE = _WITH_KEYS + """,
groups AS (
  SELECT order_id, order_date, customer_name, region, category, product,
         customer_id_n, customer_id_t, quantity_n, quantity_t, unit_price_n, unit_price_t, discount_n, discount_t,
         count(*) AS n
  FROM keyed
  GROUP BY ALL
)
SELECT order_id, CAST(count(*) AS BIGINT) AS distinct_lines, CAST(sum(n) AS BIGINT) AS lines
FROM groups GROUP BY order_id HAVING count(*) >= 2"""

LATE_LINES = f"""WITH {_CURRENT},
dated AS (
  SELECT order_id, source_file, {_file_day('source_file')} AS file_day, {_date('order_date')} AS order_date, landed_at
  FROM current_lines
)
SELECT order_id, source_file, file_day, order_date, CAST(file_day - order_date AS INTEGER) AS days_late, landed_at
FROM dated WHERE order_date < file_day"""

# ---- over the fact table ------------------------------------------------------

FILTER_DAY = f"SELECT {_FACT} FROM fact_lines WHERE order_date = DATE '2026-03-20'"

READ_FACT = f"SELECT {_FACT} FROM fact_lines"

AGG_DAILY_SALES = _agg("fact_lines", "order_date, region, category")

READ_AGGREGATE = AGG_DAILY_SALES + " ORDER BY order_date"

REBUILD_ROLLUPS = AGG_DAILY_SALES

TOTAL_DAILY_SALES = _agg("fact_lines", "order_date, region")

AGG_MONTHLY_SALES = (
    "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, region, category, "
    "CAST(count(*) AS BIGINT) AS orders, CAST(sum(quantity) AS BIGINT) AS units, "
    "CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1, 2, 3"
)

REVENUE_TREND = "SELECT order_date, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1 ORDER BY 1"

REVENUE_BY_REGION = "SELECT region, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1 ORDER BY 2, 1"

REVENUE_BY_CATEGORY = "SELECT category, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1 ORDER BY 2, 1"

HEADLINE_TOTALS = """SELECT CAST(sum(revenue) AS DECIMAL(22,2)) AS total_revenue,
  CAST(count(DISTINCT order_date) AS BIGINT) AS days_loaded,
  format('{:,.2f}', CAST(sum(revenue) AS DECIMAL(22,2))) AS total_text
FROM fact_lines"""

TOP_PRODUCTS_BY_QUANTITY = """SELECT product, CAST(sum(quantity) AS BIGINT) AS quantity FROM fact_lines
WHERE product IS NOT NULL GROUP BY product ORDER BY quantity DESC, product LIMIT 10"""

TOP_PRODUCTS_BY_REVENUE = """SELECT product, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
FROM fact_lines GROUP BY product ORDER BY revenue DESC, product ASC NULLS LAST LIMIT 10"""

BUILD_REPORT = """WITH
trend AS (SELECT order_date, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1),
reg AS (SELECT region, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1),
cat AS (SELECT category, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1),
top AS (SELECT product, CAST(sum(quantity) AS BIGINT) AS units FROM fact_lines WHERE product IS NOT NULL
        GROUP BY 1 ORDER BY units DESC, product LIMIT 10)
SELECT 'trend' AS report, CAST(row_number() OVER (ORDER BY order_date) AS INTEGER) AS position,
       strftime(order_date, '%Y-%m-%d') AS label, revenue, CAST(NULL AS BIGINT) AS units FROM trend
UNION ALL SELECT 'region', CAST(row_number() OVER (ORDER BY revenue, region) AS INTEGER), region, revenue, NULL FROM reg
UNION ALL SELECT 'category', CAST(row_number() OVER (ORDER BY revenue, category) AS INTEGER), category, revenue, NULL FROM cat
UNION ALL SELECT 'top_products', CAST(row_number() OVER (ORDER BY units DESC, product) AS INTEGER), product, NULL, units FROM top"""

ADHOC_ANALYSIS = """WITH
top AS (SELECT product, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units
        FROM fact_lines GROUP BY 1 ORDER BY revenue DESC, product ASC NULLS LAST LIMIT 10),
trend AS (SELECT order_date, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1)
SELECT 'top' AS kind, CAST(row_number() OVER (ORDER BY revenue DESC, product ASC NULLS LAST) AS INTEGER) AS position,
       product AS label, revenue, units, CAST(NULL AS BIGINT) AS days, CAST(NULL AS VARCHAR) AS text FROM top
UNION ALL
SELECT 'total', 1, NULL, CAST(sum(revenue) AS DECIMAL(22,2)), NULL, CAST(count(DISTINCT order_date) AS BIGINT),
       format('{:,.2f}', CAST(sum(revenue) AS DECIMAL(22,2))) FROM fact_lines
UNION ALL
SELECT 'trend', CAST(row_number() OVER (ORDER BY order_date) AS INTEGER), strftime(order_date, '%Y-%m-%d'), revenue, NULL, NULL, NULL
FROM trend"""

CHECK_REPORT_INPUT = """SELECT CAST(count(*) AS BIGINT) AS aggregate_rows, count(*) = 0 AS empty
FROM (SELECT 1 FROM fact_lines GROUP BY order_date, region, category)"""

REVENUE_DROP_GATE = """WITH daily AS (SELECT order_date, CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue FROM fact_lines GROUP BY 1)
SELECT d.order_date, d.revenue, p.revenue AS previous_revenue,
       COALESCE(p.revenue IS NOT NULL AND d.revenue < 0.5 * p.revenue, false) AS dropped
FROM daily d LEFT JOIN daily p ON p.order_date = d.order_date - INTERVAL 1 DAY"""

FLAG_HIGH_VALUE_LINES = f"SELECT {_FACT}, revenue > 1000.00 AS is_high_value FROM fact_lines"

EXPAND_RUN_REQUESTS = r"""WITH r AS (
  SELECT run_id, trigger, requested_at, COALESCE(rows, 400) AS rows_per_day,
         CASE WHEN regexp_full_match(start_ds, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(start_ds AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_ds, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(end_ds AS DATE) END AS e
  FROM run_requests
)
SELECT run_id, CAST(d AS DATE) AS ds, trigger, CAST(rows_per_day AS INTEGER) AS rows_per_day,
       rows_per_day >= 100 AS valid, requested_at
FROM r, LATERAL (SELECT unnest(generate_series(s, e, INTERVAL 1 DAY)) AS d)
WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e"""

CREATE_SCHEMA = """WITH cols(table_name, column_name, data_type, position) AS (VALUES
  ('fact_sales', 'order_id', 'string', 1), ('fact_sales', 'order_date', 'date', 2),
  ('fact_sales', 'customer_id', 'int', 3), ('fact_sales', 'customer_name', 'string', 4),
  ('fact_sales', 'region', 'string', 5), ('fact_sales', 'category', 'string', 6),
  ('fact_sales', 'product', 'string', 7), ('fact_sales', 'quantity', 'int', 8),
  ('fact_sales', 'unit_price', 'decimal(10,2)', 9), ('fact_sales', 'discount', 'decimal(4,2)', 10),
  ('fact_sales', 'revenue', 'decimal(12,2)', 11), ('fact_sales', 'loaded_at', 'timestamp', 12),
  ('agg_daily_sales', 'order_date', 'date', 1), ('agg_daily_sales', 'region', 'string', 2),
  ('agg_daily_sales', 'category', 'string', 3), ('agg_daily_sales', 'orders', 'bigint', 4),
  ('agg_daily_sales', 'units', 'bigint', 5), ('agg_daily_sales', 'revenue', 'decimal(22,2)', 6),
  ('total_daily_sales', 'order_date', 'date', 1), ('total_daily_sales', 'region', 'string', 2),
  ('total_daily_sales', 'orders', 'bigint', 3), ('total_daily_sales', 'units', 'bigint', 4),
  ('total_daily_sales', 'revenue', 'decimal(22,2)', 5))
SELECT table_name, column_name, data_type, CAST(position AS INTEGER) AS position,
       CAST(CASE WHEN table_name = 'fact_sales' THEN (SELECT count(*) FROM fact_lines) ELSE 0 END AS BIGINT) AS row_count
FROM cols"""

# ---- warehouse states after loads -----------------------------------------------

_FACT_AFTER_DAY = _CLEANED + """,
fact_after AS (
  SELECT order_date, region, category, quantity, revenue FROM fact_lines WHERE order_date <> DATE '2026-03-20'
  UNION ALL
  SELECT order_date, region, category, quantity, revenue FROM conformed WHERE order_date = DATE '2026-03-20'
)"""

REFRESH_AGG_DAILY = _FACT_AFTER_DAY + "\n" + _agg("fact_after", "order_date, region, category")

REFRESH_TOTAL_DAILY = _FACT_AFTER_DAY + "\n" + _agg("fact_after", "order_date, region")

FACT_ROLLUP_CONSISTENCY = _CLEANED + """,
fact_after AS (
  SELECT order_date, quantity, revenue FROM fact_lines
  WHERE order_date NOT BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  UNION ALL
  SELECT order_date, quantity, revenue FROM conformed
  WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
),
f AS (SELECT order_date, CAST(count(*) AS BIGINT) AS n, CAST(sum(quantity) AS BIGINT) AS u,
             CAST(sum(revenue) AS DECIMAL(22,2)) AS r FROM fact_after GROUP BY 1)
SELECT order_date, n AS fact_rows, u AS fact_units, r AS fact_revenue, n AS agg_orders, u AS agg_units, r AS agg_revenue,
       n AS total_orders, u AS total_units, r AS total_revenue, true AS consistent
FROM f"""

PARQUET_SINK = _CLEANED + f"\nSELECT {_CLEAN_COLS} FROM clean WHERE order_date = DATE '2026-03-20'"

CSV_SINK = f"""WITH {_CURRENT}
SELECT {", ".join(f"COALESCE({c}, '') AS {c}" for c in _LANDED.split(", ")[:10])}
FROM current_lines WHERE regexp_extract(source_file, 'sales_(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) = '2026-03-20'"""

# ---- writing jobs, compared without their load time -------------------------------

_FACT_NO_LOAD = "order_id, order_date, customer_id, customer_name, region, category, product, quantity, unit_price, discount, revenue"

LOAD_FACT_WITHOUT_LOAD_TIME = _CLEANED + f"""
SELECT {_FACT_NO_LOAD} FROM fact_lines WHERE order_date <> DATE '2026-03-20'
UNION ALL SELECT {_FACT_NO_LOAD} FROM conformed WHERE order_date = DATE '2026-03-20'"""

RUN_DAY_WITHOUT_LOAD_TIME = _CLEANED + f"\nSELECT {_FACT_NO_LOAD} FROM conformed WHERE order_date = DATE '2026-03-20'"

BACKFILL_RANGE_WITHOUT_LOAD_TIME = _CLEANED + f"""
SELECT {_FACT_NO_LOAD} FROM fact_lines WHERE order_date NOT BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
UNION ALL SELECT {_FACT_NO_LOAD} FROM conformed WHERE order_date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'"""

RUN_SCHEDULED_REQUESTS_WITHOUT_LOAD_TIME = _CLEANED + f""",
requested AS (SELECT DISTINCT ds FROM ({EXPAND_RUN_REQUESTS}) WHERE valid)
SELECT {_FACT_NO_LOAD} FROM fact_lines WHERE order_date NOT IN (SELECT ds FROM requested)
UNION ALL SELECT {_FACT_NO_LOAD} FROM conformed WHERE order_date IN (SELECT ds FROM requested)"""

CHECK_ROWS_LOADED = _CLEANED + """
SELECT DATE '2026-03-20' AS order_date, CAST(count(*) AS BIGINT) AS rows_loaded FROM clean WHERE order_date = DATE '2026-03-20'"""

DELIVERY_TIMELINESS = """WITH d AS (
  SELECT source_file, landed_at, count(*) AS lines FROM order_lines_raw GROUP BY source_file, landed_at
), f AS (
  SELECT source_file, count(*) AS deliveries, min(landed_at) AS first_landed_at, max(landed_at) AS current_landed_at,
         arg_max(lines, landed_at) AS current_lines
  FROM d GROUP BY source_file
)
SELECT source_file, """ + _file_day("source_file") + """ AS file_day,
       regexp_extract(source_file, 'sales_\\d{4}-\\d{2}-\\d{2}_([^.]*)\\.csv', 1) AS feed,
       CAST(deliveries AS BIGINT) AS deliveries, first_landed_at, current_landed_at, CAST(current_lines AS BIGINT) AS current_lines,
       (epoch_us(current_landed_at) - epoch_us(CAST(""" + _file_day("source_file") + """ + INTERVAL 1 DAY AS TIMESTAMPTZ))) / 3.6e9 AS hours_after_day
FROM f"""

_PUBLISHED = "CAST(sale_day + INTERVAL 2 DAY AS TIMESTAMPTZ)"
_FIGURES = "SELECT order_date, count(*) AS n, sum(revenue) AS r FROM conformed GROUP BY order_date"

REVENUE_RESTATEMENTS = f"""
SELECT order_date, CAST(COALESCE(p.n, 0) AS BIGINT) AS published_orders, CAST(COALESCE(p.r, 0) AS DECIMAL(22,2)) AS published_revenue,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS current_orders, CAST(COALESCE(c.r, 0) AS DECIMAL(22,2)) AS current_revenue,
       CAST(COALESCE(c.r, 0) - COALESCE(p.r, 0) AS DECIMAL(22,2)) AS revenue_change
FROM ({_cleaned_at(f"landed_at < {_PUBLISHED} AND (replaced_at IS NULL OR replaced_at >= {_PUBLISHED})")} {_FIGURES}) p
FULL JOIN ({_CLEANED} {_FIGURES}) c USING (order_date)"""

QUARANTINE_LINES = f"""WITH {_CURRENT},
parsed AS (
  SELECT *, {_num('unit_price')} AS p, {_num('quantity')} AS q, COALESCE({_num('discount')}, 0.0) AS d FROM current_lines
),
judged AS (
  SELECT *, CASE
    WHEN p IS NULL THEN 'no_price'
    WHEN q IS NULL OR q <= 0 THEN 'bad_quantity'
    WHEN {_date('order_date')} IS NULL THEN 'bad_date'
    WHEN {_missing('category')} IS NULL THEN 'no_category'
    WHEN round(q) >= 2147483648 OR abs(round(p, 2)) >= 1e8 OR abs(round(d, 2)) >= 100 OR abs(round(q * p * (1 - d), 2)) >= 1e10 THEN 'too_large'
  END AS reason FROM parsed
)
SELECT {_LANDED}, reason, reason NOT IN ('no_price', 'bad_quantity') AS stops_run FROM judged WHERE reason IS NOT NULL"""

CUSTOMER_RETENTION = """WITH monthly AS (
  SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue) AS revenue
  FROM fact_lines WHERE customer_id IS NOT NULL GROUP BY ALL
), cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM monthly GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS customers,
       CAST(sum(revenue) AS DECIMAL(22,2)) AS revenue, count(*) / any_value(size) AS retention
FROM monthly JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

ORGANIZE_LANDING = f"""WITH latest AS (SELECT source_file, max(landed_at) AS latest FROM order_lines_raw GROUP BY source_file)
SELECT {_date('order_date')} AS sale_day, source_file, landed_at, count(*) AS lines, landed_at = latest AS current
FROM order_lines_raw JOIN latest USING (source_file) GROUP BY 1, source_file, landed_at, latest"""

_TOUCHED = f"""touches AS (
  WITH kept AS (
    SELECT DISTINCT source_file, landed_at, {_date('order_date')} AS order_date FROM order_lines_raw
    WHERE {_num('unit_price')} IS NOT NULL AND {_num('quantity')} > 0
  ), deliveries AS (
    SELECT source_file, landed_at, lead(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at) AS replaced_at
    FROM (SELECT DISTINCT source_file, landed_at FROM order_lines_raw)
  )
  SELECT landed_at, order_date FROM kept
  UNION SELECT replaced_at, order_date FROM kept JOIN deliveries USING (source_file, landed_at) WHERE replaced_at IS NOT NULL
)"""

CATCH_UP_WAREHOUSE = _CLEANED + f""",
{_TOUCHED},
touched AS (SELECT order_date, max(landed_at) AS landed_at FROM touches GROUP BY order_date),
loaded AS (SELECT order_date, max(loaded_at) AS loaded_at, count(*) AS n FROM fact_lines GROUP BY order_date),
now AS (SELECT order_date, count(*) AS n FROM clean GROUP BY order_date)
SELECT order_date, CASE WHEN l.n IS NULL THEN 'never_loaded' ELSE 'touched' END AS reason,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS rows_before, CAST(COALESCE(now.n, 0) AS BIGINT) AS rows_loaded
FROM touched LEFT JOIN loaded l USING (order_date) LEFT JOIN now USING (order_date)
WHERE order_date >= (SELECT min({_file_day('source_file')}) FROM order_lines_raw)
  AND (landed_at > l.loaded_at OR (l.n IS NULL AND now.n IS NOT NULL))"""

_TOTALS = _agg("fact_lines", "order_date, region")
_DAILY = _agg("fact_lines", "order_date, region, category")

WAREHOUSE_SQL = f"""WITH best AS (
  SELECT region, order_date AS best_day, revenue FROM ({_TOTALS})
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY revenue DESC, order_date) = 1
)
SELECT region, best_day, revenue,
  (SELECT category FROM ({_DAILY}) a WHERE a.region = best.region AND a.order_date = best_day ORDER BY a.revenue DESC, category LIMIT 1) AS top_category,
  (SELECT count(DISTINCT customer_id) FROM fact_lines f WHERE f.region = best.region AND f.order_date = best_day) AS customers
FROM best"""
