"""Property tests: number parsing against a plain-Python version of the
rule, and results that do not depend on the shuffle partition count."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions import is_missing, parse_number
from tillroll.schemas import NA_TOKENS

_RULE = re.compile(r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*")


def _python_number(text):
    if text is None or not _RULE.fullmatch(text):
        return None
    return float(text.strip(" \t"))


_pieces = st.sampled_from(["0", "1", "7", "12", ".", "-", "+", "e", "E", " ", "\t", "x", ",", "$", "inf", "NaN", "5"])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(_pieces, max_size=6).map("".join), min_size=1, max_size=40))
def test_number_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [_python_number(t) for t in texts]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(NA_TOKENS + ["", " NA", "na", "Null ", "x" * 30]), st.text(max_size=12)), min_size=1, max_size=30))
def test_missing_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(is_missing(F.col("t"))).collect()]
    assert got == [t == "" or t in NA_TOKENS for t in texts]


def test_results_do_not_depend_on_partition_count(spark, small_tables):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(sorted(map(tuple, jobs.daily_sales_from_raw(spark, small_tables).collect())))
            out.append(sorted(map(tuple, jobs.cleaning_loss_by_file(spark, small_tables).collect())))
        assert out[0] == out[2] and out[1] == out[3]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
