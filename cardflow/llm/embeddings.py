"""Near-duplicate vectors by binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's components
are a balanced binary code.  The code is cut into chunks, one hash table for each; close
vectors share a chunk in some table.  Within a table's bucket the original vectors
decide, by cosine in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.components import connected_components
from cardflow.session import configure

TABLES = 8  # of one chunk each
CHUNK_BITS = 8
BLOCK = 2048  # vectors of a bucket compared with as many others at a time


def learn_rotation(vectors: np.ndarray, bits: int, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The centre and a projection to ``bits`` components whose signs lose little.

    Principal components, rotated so that they lie close to the corners of a cube.  If
    there are fewer dimensions than bits, several rotations stand side by side.
    """
    rng = np.random.default_rng(seed)
    centre = vectors.mean(axis=0)
    centred = vectors - centre
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
    reduced, found = centred @ axes, []
    for _ in range(-(-bits // axes.shape[1])):
        turn = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(rounds):
            corners = np.where(reduced @ turn > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(corners.T @ reduced)
            turn = (left @ right).T
        found.append(axes @ turn)
    return centre, np.hstack(found)[:, :bits]


def _local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 with links a-b, the smallest node that each one reaches."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _compare(table: int, rows: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links within one block, or between two blocks, of a bucket.

    A pair that an earlier table has in one bucket too is left to that table, so every
    link counts once.
    """
    unit, codes = np.stack(rows["unit"].to_numpy()), np.stack(rows["codes"].to_numpy())
    left, right = (np.flatnonzero(rows["side"].to_numpy() != s) for s in (2, 1))  # side 0: both
    a, b = np.nonzero(unit[left] @ unit[right].T >= threshold)
    a, b = left[a], right[b]
    if len(left) == len(rows):
        a, b = a[a < b], b[a < b]
    new = ~(codes[a, :table] == codes[b, :table]).any(axis=1)
    a, b = a[new], b[new]
    if not len(a):
        return None
    copies, ids = rows["copies"].to_numpy(), rows["id"].to_numpy()
    links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    root = _local_components(len(rows), a, b)
    some = links > 0
    return pd.DataFrame({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, sample: int = 20_000) -> DataFrame:
    """Links between the rows of ``vectors(vec_id, embedding, label)``.

    Two vectors are linked if their labels are equal and not null and their cosine is at
    least ``threshold``.  Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest
    vec_id reachable, itself included) and ``kept`` (is it that one?).  Vectors that are
    null, zero or hold null or non-finite components, and rows with a null id or label,
    link with nothing.  Shorter vectors count as if filled up with zeros.  Other columns
    are ignored.

    The rotation is learnt from at most ``sample`` vectors; every vector is indexed and
    compared.  Equal vectors are compared once, as one with a number of copies.  A large
    bucket is split into blocks, and links are counted where they are found, so pairs
    never leave a task.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding"))).checkpoint()
    good = rows.where("embedding is not null")
    classes = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    classes = classes.checkpoint()

    size = classes.agg(F.max(F.size("embedding"))).first()[0] or 1

    def units(column: pd.Series) -> np.ndarray:
        matrix = np.zeros((len(column), size))
        for i, v in enumerate(column):
            matrix[i, : len(v)] = v
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").toPandas()["embedding"]
    bits = TABLES * CHUNK_BITS
    centre, projection = learn_rotation(units(chosen), bits) if len(chosen) else (np.zeros(size), np.zeros((size, bits)))

    def coded(batches):
        for batch in batches:
            unit = units(batch["embedding"])
            codes = np.packbits((unit - centre) @ projection > 0, axis=1).astype(np.int32)
            yield batch[["label", "id", "copies"]].assign(unit=list(unit), codes=list(codes))

    label_type = classes.schema["label"].dataType.simpleString()
    codes = classes.mapInPandas(coded, f"label {label_type}, id long, copies long, unit array<double>, codes array<int>")
    codes = codes.checkpoint()
    entries = codes.select("*", F.posexplode("codes").alias("table", "chunk"))
    buckets = entries.groupBy("label", "table", "chunk").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    # A row of block x meets block x itself (side 0), smaller blocks (as side 2) and larger ones (as side 1).
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = entries.join(buckets, ["label", "table", "chunk"]).withColumn("own", own).withColumn("other", other).select(
        "label", "table", "chunk", "id", "copies", "unit", "codes",
        F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side"),
    )
    entries_in_all = TABLES * codes.count()
    groups = max(1, entries_in_all // (4 * BLOCK))  # many small buckets share a group

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = [
            _compare(key[0], rows, threshold)
            for key, rows in group.groupby(["table", "chunk", "i", "j", "label"], sort=False)
            if len(rows) > 1
        ]
        found = [f for f in found if f is not None]
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "root": []}, dtype="int64")

    placed = placed.withColumn("group", F.pmod(F.xxhash64("label", "table", "chunk", "i", "j"), F.lit(groups)))
    found = placed.groupBy("group").applyInPandas(compare, "id long, links long, root long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = classes.join(links, "id", "left").join(components, F.col("id") == F.col("node"), "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = rows.join(classes, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return linked.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate links over the whole of ``embeddings``."""
    return near_duplicate_vectors(configure(spark).read.parquet(f"{source_dir}/embeddings.parquet"))
