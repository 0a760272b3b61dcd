"""Exact duplicates: streams against grouping by whole text, over one and several runs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cardflow.llm import exact

SCHEMA = "doc_id long, text string, digest string, row string"


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[_lower(text)].append(doc_id)
    found = []
    for ids in groups.values():
        known = [i for i in ids if i is not None]
        keep = max(known, default=None)
        found += [(i, keep, len(ids)) for i in ids]
    return sorted(found, key=repr)


def _found(spark, path, state):
    rows = exact.duplicates(spark, path, state).collect()
    kept = [r for r in rows if r.kept]
    assert len(kept) == len({(r.keep_id, r.digest, r.group_size) for r in rows})  # one row of each group stays
    assert all(r.doc_id == r.keep_id for r in kept)
    return sorted(((r.doc_id, r.keep_id, r.group_size) for r in rows), key=repr)


FIRST = [
    (1, "Same text", "x", "y"), (2, "same TEXT", None, None), (3, "same text ", "x", "y"), (4, None, None, None),
    (5, "", "x", None), (6, "ÄRGER", None, None), (7, "äRGER", None, None), (8, "ÄRger", None, None),
    (9, "long " * 100_000, None, None), (None, "same text", None, None), (None, "alone", None, None),
]
LATER = [(10, "SAME TEXT", None, None), (10, "SAME TEXT", None, None), (11, "new", None, None), (0, "NEW", None, None)]


# With a digest of few values, different texts share one and only their content tells them apart.
@pytest.mark.parametrize("digest", [exact.sha256, lambda text: (F.char_length(text) % 2).cast("string")])
def test_groups_equal_grouping_by_text_over_several_runs(spark, tmp_path, digest):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    seen = []
    for rows in (FIRST, LATER, []):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)
        seen += rows
        for _ in range(2):  # a second run over the same files adds nothing
            exact.take_up(spark, path, state, digest, files_per_batch=1)
        assert _found(spark, path, state) == _expected(seen)


def test_empty_table(spark, tmp_path):
    path, state = str(tmp_path / "docs"), str(tmp_path / "state")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    exact.take_up(spark, path, state)
    assert exact.duplicates(spark, path, state).collect() == []


def test_whole_table(spark, data_dir):
    source = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()
    rows = exact.documents_without_copies(spark, source).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size) for r in rows), key=repr) == _expected(docs)
    assert all(r.kept == (r.doc_id == r.keep_id) and len(r.text_sha256) == 64 for r in rows)
