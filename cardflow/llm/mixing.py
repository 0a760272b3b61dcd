"""Mixing documents to target shares of sources, languages and topics.

Iterative proportional fitting rakes the token weights of the cells (one source, language
and topic each) until every margin meets its target.  A cell's weight over its tokens is
the probability with which its documents are sampled.  Only DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.session import configure

# Topics by words that a text contains; the first that fits counts, else "general".
TOPICS = {
    "licence": ("icense", "icence", "opyright", "rights reserved"),
    "contact": ("@",),
    "web": ("http", "www."),
}
BROADCAST_CELLS = 100_000
SWEEPS = 4  # between two checkpoints


def topic_of(text: Column) -> Column:
    """The topic of a text, by the word lists above."""
    found = F.when(F.coalesce(text, F.lit("")) == "", "general")
    for topic, words in TOPICS.items():
        found = found.when(reduce(Column.__or__, (F.contains(text, F.lit(w)) for w in words)), topic)
    return found.otherwise("general")


def count_tokens(text: Column) -> Column:
    """Words between ASCII white space; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def tempered_shares(cells: DataFrame, dimension: str, exponent: float) -> DataFrame:
    """Target shares ``(dimension, share)``: token shares raised to ``exponent``, made to sum to one.

    1 keeps the corpus as it is, 0 gives every value the same share.
    """
    sums = cells.groupBy(dimension).agg(F.pow(F.sum("tokens").cast("double"), exponent).alias("raised"))
    return sums.select(dimension, (F.col("raised") / sums.agg(F.sum("raised")).scalar()).alias("share"))


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], budget: float, tolerance: float = 1e-3, max_rounds: int = 10
) -> DataFrame:
    """``cells(dimensions..., tokens)`` with ``weight``, the tokens to take from each cell.

    Each sweep scales the weights to the target shares of one dimension after the other.
    A cell never gives more than it holds, so a margin that asks for more than there is
    gets all there is.  A value without a target gets nothing.  Ends when a round of
    ``SWEEPS`` moves no weight by more than ``tolerance`` of its cell's tokens, or after
    ``max_rounds``.

    Cells are sums over documents, so a hot source is as cheap as any other.
    """
    names = cells.columns
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    shares = cells.withColumn("weight", F.col("tokens") * F.lit(budget / total))
    for i, (name, target) in enumerate(targets.items()):
        shares = shares.join(target.select(name, F.col("share").alias(f"share{i}")), name, "left")
    raked = shares.fillna(0.0, [f"share{i}" for i in range(len(targets))]).checkpoint()
    few = raked.count() <= BROADCAST_CELLS
    for _ in range(max_rounds):
        # Few cells, as is usual, are raked by one task, which needs no exchange between dimensions.
        new = (raked.coalesce(1) if few else raked).withColumn("before", F.col("weight"))
        for _ in range(SWEEPS):
            for i, name in enumerate(targets):
                margin = F.sum("weight").over(Window.partitionBy(name))
                scaled = F.col("weight") * F.col(f"share{i}") * budget / F.nullif(margin, F.lit(0.0))
                new = new.withColumn("weight", F.least(F.coalesce(scaled, F.lit(0.0)), F.col("tokens")))
        new = new.checkpoint()
        moved = new.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()[0]
        raked = new.drop("before")
        if moved is None or moved <= tolerance:
            break
    return raked.select(*names, "weight")


def sampling(
    docs: DataFrame, exponent: float = 0.7, keep: float = 0.7, seed: int = 11
) -> DataFrame:
    """What each of ``docs(doc_id, text, source, lang)`` is sampled with, and the outcome.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability`` and
    ``sampled``.  ``keep`` is the share of all tokens to take; ``exponent`` tempers the
    target shares.  A null source or language counts as an empty one.  Texts without
    words weigh nothing in any margin and are not sampled.  The draw is a hash of the
    doc_id, so a repeated or recomputed row always has the same outcome.
    """
    known = docs.select(
        "doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "lang")),
        topic_of(F.col("text")).alias("topic"), count_tokens(F.col("text")).alias("n_tokens"),
    ).checkpoint()
    dimensions = ["source", "lang", "topic"]
    cells = known.groupBy(*dimensions).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0").checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    targets = {name: tempered_shares(cells, name, exponent) for name in dimensions}
    raked = rake(cells, targets, keep * total)
    chances = raked.select(*dimensions, (F.col("weight") / F.col("tokens")).alias("chance")).checkpoint()
    if chances.count() <= BROADCAST_CELLS:
        chances = F.broadcast(chances)
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    probability = F.when(F.col("n_tokens") > 0, F.coalesce("chance", F.lit(0.0))).otherwise(0.0)
    return known.join(chances, dimensions, "left").select(
        "doc_id", *dimensions, "n_tokens", probability.alias("probability"), (draw < probability).alias("sampled")
    )


def sample_mix(docs: DataFrame) -> DataFrame:
    """The sampled documents, with the columns of ``docs``; rows with a null id are drawn as one."""
    chosen = sampling(docs).where("sampled").select(F.col("doc_id").alias("chosen_id")).distinct()
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")


def sampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sampling probabilities and outcomes for every document of ``documents``."""
    return sampling(configure(spark).read.parquet(f"{source_dir}/documents.parquet"))
