"""Versioned tables: writes make new versions, appends add files, compaction keeps rows."""

import tempfile

import pytest

from cardflow.storage import TableStore


def test_versions_appends_and_compaction(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    with pytest.raises(FileNotFoundError):
        store.read("t")
    first = store.write("t", spark.range(5).toDF("k"))
    assert store.current_paths("t")[0].endswith("/t/v00000") and first.count() == 5
    store.append("t", spark.range(5, 8).toDF("k"))
    assert sorted(r.k for r in store.read("t").collect()) == list(range(8))
    store.compact("t", files=1)
    assert [p[-9:] for p in store.current_paths("t")] == ["/t/v00001"]
    assert sorted(r.k for r in store.read("t").collect()) == list(range(8))
    assert len(store.read("t").inputFiles()) == 1
