"""The corpus operators applied to a folder of corpus tables.

Each function takes the session and the folder that holds documents, pages and
labels, runs one operator over the whole table with its production settings,
and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_pair, chosen_paths, exact_copies, line_rules, near_duplicates as near, packing, sharding, token_counts as counts,
    token_files, toxicity, url_rules,
)
from tillroll.llm.tables import stored
from tillroll.llm.tokens import tokenizer_path
from tillroll.session import new_work_dir, read_table

#: Token ids that close a document in the token files and in packed sequences.
FILE_END, SEQUENCE_END = 0, 2
SEQUENCE_LENGTH = 1024
SHARDS = 16

#: Host, path and verdict of the rules that pages are held against.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: The labelled categories of the toxicity chain, the deciding one last.
CATEGORIES = ["low_quality", "toxic"]
TOXIC_FROM = 0.5


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, n_shingles, n_links, the number of its near duplicates, and
    component_id, the smallest id of the documents that such links connect."""
    return near.near_duplicates(read_table(spark, tables, "documents"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document as it is and without its repeated lines."""
    return counts.counted(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """page_id, host, path, the rule that decides and its verdict."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return url_rules.judged(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def token_file_contents(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents' token ids to compressed files and returns, read
    back from them, each document's place, number of ids and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_files(read_table(spark, tables, "documents"), path, tokenizer_path("byte_bpe_50k.json"), FILE_END)
    return token_files.read_summary(spark, path)


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, n_tokens, and digests of the ids and of the bytes they decode to."""
    ranks = byte_pair.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ids = byte_pair.encoded(read_table(spark, tables, "documents"), ranks)
    return byte_pair.decoded(ids, ranks).select(
        "doc_id", "n_tokens",
        F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it stays."""
    return line_rules.line_cleaned(read_table(spark, tables, "documents")).drop("clean_text")


def toxicity_chain(spark: SparkSession, tables: str) -> toxicity.Chain:
    """The chain trained on the labels table."""
    labels = read_table(spark, tables, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return toxicity.trained(read_table(spark, tables, "documents"), labels, CATEGORIES)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, the probability of each category, and whether it is toxic."""
    found = toxicity.scored(read_table(spark, tables, "documents"), toxicity_chain(spark, tables))
    return found.withColumn("toxic", F.col("p_toxic") >= TOXIC_FROM)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The token pieces of all documents and their places in sequences."""
    return packed_documents(read_table(spark, tables, "documents"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """docs as token pieces packed into sequences of SEQUENCE_LENGTH."""
    pieces = packing.token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_END, SEQUENCE_LENGTH)
    return packing.packed(pieces, SEQUENCE_LENGTH)


def copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """For each document the copy that stays, and how many copies there are."""
    return exact_copies.copy_groups(read_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in shards of equal row counts that keep equal texts
    together: doc_id, size, text_crc32, law, shard, slot and grown_shard."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, tables, "documents").select(
        F.col("doc_id").alias("id"), (F.length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("link"),
    )
    placed = sharding.balanced_shards(stored(rows, "texts"), SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chosen_path_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, n_shingles, component_id and whether the document stays when each
    component of near duplicates keeps its smallest id."""
    return chosen_paths.near_duplicates(read_table(spark, tables, "documents"))
