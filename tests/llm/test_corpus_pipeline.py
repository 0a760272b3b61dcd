"""Every stage of the corpus pipeline on made-up documents with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines int, row string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(900)]
    line = lambda: " ".join(rng.choices(words, k=14)) + "."
    text = lambda n=5: "\n".join(line() for _ in range(n))
    shared, copied = line(), text()
    rows = [(i, text(), rng.choice(["en", "de", None]), rng.choice(["a", "b"]), 0, 7, "kept") for i in range(60)]
    rows += [(i, text() + "\n" + shared, "en", "a", 0, 7, "kept") for i in (60, 61)]
    rows += [(70, copied, "en", "a", 0, 7, "kept"), (71, copied.replace(".", "!", 1), None, None, None, None, None)]
    rows += [(80, text(), "en", "a", 0, 7, "kept")] * 2  # loaded twice
    rows += [(90, text(), "en", "b", 0, 7, "kept"), (90, text() + "\n" + shared, "en", "b", 0, 7, "kept")]  # share an id
    rows += [(None, text(), "en", "a", 0, 7, "kept"), (None, text(), "en", "a", 0, 7, "kept")]
    return rows + [(100, None, "en", "a", 0, 7, ""), (101, "", "en", "a", 0, 7, ""), (102, text(2000), "en", "b", 0, 7, "kept")]


@pytest.fixture(scope="module")
def results(spark, rows):
    """What each stage makes of all that the one before kept."""
    docs, found = spark.createDataFrame(rows, SCHEMA).repartition(4), []
    for _, stage in corpus_pipeline.STAGES:
        made = stage(spark, docs, "").collect()
        found.append(made)
        if stage is not corpus_pipeline.encode:
            docs = spark.createDataFrame(made, SCHEMA).repartition(3)
    return found


def test_quality_rules_keep_clean_documents(rows, results):
    expected = [(*r[:4], len(r[1]), *r[5:]) for r in rows if r[1]]
    assert sorted(map(tuple, results[0]), key=repr) == sorted(expected, key=repr)


def test_lines_are_removed_from_their_own_text_only(rows, results):
    before, after = results[0], results[1]
    shared = next(r.text for r in before if r.doc_id == 60).split("\n")[-1]
    assert sum(shared in r.text for r in after) == 1
    alone = {r[1] for r in rows if r[1] and shared not in r[1] and r[0] not in (70, 71)}
    assert alone <= {r.text for r in after}
    assert all(r.n_chars == len(r.text) and r.n_lines in (7, None) for r in after)


def test_one_document_of_each_group_stays(results):
    after = results[2]
    ids = [r.doc_id for r in after]
    assert ids.count(80) == 1 and ids.count(90) == 2 and ids.count(None) == 2
    assert len(ids) == len({(r.doc_id, r.text) for r in after})
    assert {r.text for r in results[1]} == {r.text for r in after} | {r.text for r in results[1] if r.doc_id in (70, 71)}


def test_mix_and_tokens(results):
    mixed, encoded = results[3:]
    assert {tuple(r) for r in mixed} <= {tuple(r) for r in results[2]} and len(mixed) < len(results[2])
    assert len(encoded) == len(mixed)


def test_stages_take_an_empty_table(spark, rows):
    docs = spark.createDataFrame(rows[:1], SCHEMA).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
