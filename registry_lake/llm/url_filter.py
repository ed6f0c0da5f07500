"""Judge URLs against a list of host and path rules.

Every URL is expanded into its host suffixes times its path prefixes that end
in a slash. The expressions meet the rules in an equi-join on the first bits of
their SHA-256 digests; then the full digest and the rest of the rule's path are
confirmed, and the longest matching rule decides. Work per URL depends on the
depth of the rules, not on their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.joins import small_side

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SHORT_DIGITS = 8


def host_of(url: Column) -> Column:
    """The URL's host, A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The URL's path without query and fragment; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _folder(path: Column) -> Column:
    """The path up to its last slash; empty without one."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def judge_urls(df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's path. The
    longest rule wins; of equally long ones the one with the longer host, and of
    repeated ones ``block``. Without a matching rule ``rule`` is null and the
    verdict is ``default``. Repeated rows are all kept. Columns of ``df`` with
    one of the four names are replaced.
    """
    parts = df.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    listed = rules.select(
        F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
    ).filter("rule_host <> ''").distinct()
    listed = listed.withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path"))), 256))
    depth = listed.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.max(_slashes(F.col("rule_path"))).alias("slashes")
    ).first()
    labels, slashes = F.lit(depth["labels"] or 1), F.lit(depth["slashes"] or 0)

    places = parts.select("host", "path").filter("host <> ''").distinct()
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(labels, F.size(F.split("host", r"\.")))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(slashes, _slashes(F.col("path")))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))),
    )
    expressions = (
        places.withColumn("suffix", F.explode(suffixes))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    keyed = listed.select(
        F.substring("digest", 1, SHORT_DIGITS).alias("short"), F.col("digest").alias("full"), "rule_host", "rule_path", "rule_verdict"
    )
    matched = expressions.join(small_side(keyed), "short").filter(
        (F.col("digest") == F.col("full")) & F.startswith("path", F.col("rule_path"))
    )
    best = matched.groupBy("host", "path").agg(
        F.max(F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
            F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"),
        )).alias("_")
    ).select("host", "path", "_.rule", "_.verdict")
    return parts.join(best, ["host", "path"], "left").select(
        *[parts[c] for c in parts.columns], best["rule"], F.coalesce(best["verdict"], F.lit(default)).alias("verdict")
    )
