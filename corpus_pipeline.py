"""From raw documents to token-ready training text, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; its result is
stored, and the next stage reads it as its documents.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and any further columns, which stay
as they are up to the last stage; ``n_chars``, where present, follows the text.  Null and
empty texts fail the quality rules.  Rows equal in id and text are one document from the
third stage on; different texts that share an id, or have none, are told apart.  An empty
table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import bpe, lines, mixing, quality_rules, simhash
from cardflow.session import configure
from cardflow.storage import new_run_dir


def clean(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that fail the quality rules, and failed lines of the others."""
    configure(spark)
    return quality_rules.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the first of repeated lines; documents of which nothing is left go."""
    configure(spark)
    names = docs.columns
    others = F.struct(F.lit(0).alias("_"), *(c for c in names if c not in ("doc_id", "text")))
    left = lines.drop_repeated_lines(docs.select("doc_id", "text", others.alias("others")))
    left = left.where((F.col("n_removed") == 0) | F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))
    changed = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return left.select(*(changed.get(c, F.col("others")[c]).alias(c) for c in names))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    configure(spark)
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics meet their target shares."""
    configure(spark)
    return mixing.sample_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    configure(spark)
    definition = bpe.read_vocabulary(os.environ["TOKENIZER_DIR"])
    return bpe.encode_and_decode(docs, definition, ("doc_id", "lang", "source"))


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared folder before the next."""
    folder = new_run_dir(configure(spark), "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
