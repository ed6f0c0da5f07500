"""Ready-made jobs over the corpus tables, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``pages``, ``embeddings``, ``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.llm.collocations import collocations
from registry_lake.llm.decontamination import find_items
from registry_lake.llm.host_rules import judge_by_host
from registry_lake.llm.main_text import extract_main_text
from registry_lake.llm.masked_lm import score_likelihood
from registry_lake.llm.mixing import count_words, mix_sources
from registry_lake.llm.ngram_join import link_documents
from registry_lake.llm.packing import pack_pieces, token_pieces
from registry_lake.llm.sharding import shard_by_bytes
from registry_lake.llm.toxicity import fit_toxicity, score_toxicity
from registry_lake.llm.url_filter import judge_urls
from registry_lake.llm.whitening import fit_whitening, whiten

#: Host, path and verdict of the URL rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread all documents over 16 shards of near-equal bytes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return shard_by_bytes(docs, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and keep it by its own and its source's quality."""
    return judge_by_host(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, docs.count())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 90 % equal."""
    return link_documents(_table(spark, data_dir, "documents"), n=3, percent=90)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of all ids is never learned from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").filter(~_held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item."""
    return find_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_main_text(_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a small network trained on the documents predicts each of them."""
    return score_likelihood(_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components, each scaled to a variance of one."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = fit_whitening(vectors, components=16)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
    return rows.select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source weight into one and a half times their words, none more than twice."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_sources(docs, weights=[3, 1, 2]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("often")).alias("taken")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_table(spark, data_dir, "documents"), threshold=100, longest=5, top=2000)
