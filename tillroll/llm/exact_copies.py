"""Exact copies of texts, found with aggregates that no large group can slow.

Copies are combined three times, each time by comparing whole texts: inside
each task (the map side of the first aggregate), between the rows of one salt,
and between the salts' winners. A text that fills a third of the corpus is thus
never gathered anywhere; each task passes on one row of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import partitions


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; a null text counts as the empty text. Of
    equal texts the row with the largest id stays, so ties cannot occur while
    ids are unique; rows that repeat an id are each counted and share a result.
    A row without an id is kept only if no copy has one. Other columns are
    ignored, an empty table gives no rows."""
    salts = partitions(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), text.alias("_text"), F.sha2(text.cast("binary"), 256).alias("text_sha256")
    )
    salted = (
        rows.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("_salt"), "text_sha256", "_text")
        .agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    )
    groups = (
        salted.groupBy("text_sha256", "_text")
        .agg(F.max("_keep").alias("keep_id"), F.sum("_size").alias("group_size"))
        .drop("_text")
    )
    return (
        rows.drop("_text").join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of docs that stay, with all their columns. Rows that repeat an id
    are judged by their own texts. Rows without an id can't be told apart, so
    they all stay."""
    dropped = copy_groups(docs, id_col, text_col).where("NOT kept")
    dropped = dropped.select(F.col("doc_id").alias("_dropped"), F.col("text_sha256").alias("_dropped_text"))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    return docs.join(dropped, (F.col(id_col) == F.col("_dropped")) & (digest == F.col("_dropped_text")), "left_anti")
