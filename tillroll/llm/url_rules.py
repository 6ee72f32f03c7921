"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host, with all its subdomains, and the start of a path. Each URL
is expanded into the expressions that could be such a rule: every suffix of its
host with every prefix of its path that ends in a slash. Expressions meet rules
on a short hash first, which only few pass; full digests then confirm a match, and
of the confirmed rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """What follows the first '://', up to '/', '?', '#' or the end, with A-Z
    in lower case; empty without '://'."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to '?', '#' or the end; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def short(expression: Column) -> Column:
    """The first 32 bits of a quick hash."""
    return F.shiftright(F.xxhash64(expression), 32)


def digest(expression: Column) -> Column:
    """The full digest that tells expressions apart."""
    return F.sha2(expression.cast("binary"), 256)


def judged(urls: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """urls with host, path, rule (host and path of the rule that decides, or
    null) and verdict (that rule's, or `otherwise`).

    rules: host (lower case), path (starting and ending in '/') and verdict.
    A rule fits a URL when its host is the URL's or a parent domain of it and
    the URL's path starts with its path. The longest fitting rule decides; of
    equally long ones that with the longer host, and of equal ones `block`.
    Repeated URLs get a row each; a null URL has an empty host and path, which
    no rule fits. Columns of urls that are called like a result are replaced."""
    known = (
        rules.groupBy("host", "path").agg(F.max("verdict").alias("_verdict"))
        .select(
            F.concat("host", "path").alias("_rule"), F.length("host").alias("_rule_host"), "_verdict",
            short(F.concat("host", "path")).alias("_short"), digest(F.concat("host", "path")).alias("_digest"),
            F.size(F.split("host", r"\.")).alias("_labels"), (F.size(F.split("path", "/")) - 1).alias("_slashes"),
        )
    )
    # No rule has more labels or slashes than these, so longer expressions cannot match.
    deepest = known.agg(F.max("_labels"), F.max("_slashes")).first()
    most_labels, most_slashes = (F.lit(n or 1) for n in deepest)
    sites = (
        urls.drop("host", "path", "rule", "verdict")
        .withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    )
    # Many URLs share a site and folder: each such address is judged once.
    address = F.regexp_extract("path", r"(?s)^(.*/)?", 1)
    labels = F.split("_host", r"\.")
    steps = F.split("_folder", "/")
    expressions = (
        sites.select(F.col("host").alias("_host"), address.alias("_folder")).where("_folder != ''").distinct()
        .withColumn("_n", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), most_labels))))
        .withColumn("_tail", F.array_join(F.slice(labels, -F.col("_n"), F.col("_n")), "."))
        .withColumn("_m", F.explode(F.sequence(F.lit(1), F.least(F.size(steps) - 1, most_slashes))))
        .withColumn("_expression", F.concat("_tail", F.array_join(F.slice(steps, 1, F.col("_m")), "/"), F.lit("/")))
        .select("_host", "_folder", "_expression", short(F.col("_expression")).alias("_short"))
    )
    likely = expressions.join(known.select("_short"), "_short", "left_semi")
    best = F.max(F.struct(F.length("_rule").alias("length"), "_rule_host", "_rule", "_verdict")).alias("_best")
    decided = (
        likely.select("_host", "_folder", digest(F.col("_expression")).alias("_digest")).join(known, "_digest")
        .groupBy("_host", "_folder").agg(best)
    )
    return (
        sites.withColumn("_address", address)
        .join(decided, (F.col("host") == F.col("_host")) & (F.col("_address") == F.col("_folder")), "left")
        .withColumns({"rule": F.col("_best._rule"), "verdict": F.coalesce("_best._verdict", F.lit(otherwise))})
        .drop("_address", "_host", "_folder", "_best")
    )
