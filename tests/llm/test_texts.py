"""Operators on document texts, against brute force over small made-up rows."""

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from cardflow.llm import bpe, katz, line_quality, lines, mixing, quality_rules, simhash, substrings

PROSE = "The river ran past the old mill and the town slept while rain fell on every roof until dawn came over the hill."


def made_up_documents() -> list[tuple]:
    """Prose, copies, near copies, junk, and odd rows: null, empty, blank, one long text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    texts = ["\n".join(prose(rng.randint(5, 40)) for _ in range(rng.randint(1, 6))) for _ in range(30)]
    long = "\n".join(prose(30) for _ in range(300))
    texts += [texts[0], texts[0], texts[1].replace("a", "b", 1), texts[2] + " end", None, "", " \n\t ", PROSE, PROSE.upper()]
    texts += [long, "so so so so " * 50, "x" * 5000, "Été à Paris 日本 🎉 <|endoftext|> !", texts[5] + "\n" + texts[6]]
    return [(i, t, "en" if i % 3 else None, f"s{i % 4}", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_removed int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("false")


def test_rule_counts_match_a_plain_count(docs, rows):
    found = {r.doc_id: r.q for r in docs.select("doc_id", quality_rules.assess(docs["text"]).alias("q")).collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times, covered = Counter(windows), set()
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered.update(range(i, i + 8))
        worded = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\f")]
        q = found[doc_id]
        assert (q.n_words, q.n_repeat_words, q.n_dup_lines) == (len(words), len(covered), len(worded) - len(set(worded)))
        assert q.word_chars == sum(len(w.decode()) for w in words)
        assert q.n_symbols == sum((text or "").count(c) for c in "#*$%&|<>")
        assert q.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (q.base_failed and q.kept)


def test_rules_drop_menus_and_keep_prose(spark):
    menu = [" | ".join(f"Page{i + j}" for j in range(8)) for i in (0, 10, 20)]
    prose = f"{PROSE}\n{' '.join(reversed(PROSE.split()))}"
    rows = [(1, f"{prose}\n{menu[0]}", 0), (2, "\n".join([PROSE, *menu]), 0)]
    kept = quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, prose)]
    assert kept[0].n_chars == len(kept[0].text)


def test_rules_drop_notices_and_menus_with_one_entry_a_line(spark):
    """The pages are made up for the test."""
    notices = [
        "We use cookies to improve your visit. By continuing to browse you agree to our use of cookies.",
        "This website uses cookies.", "\u00a9 2021 Example Press Ltd. All rights reserved.", "Terms of Use and Privacy Policy",
        "Please read our terms of service before you order.", "Share this article on Facebook", "Subscribe to our weekly newsletter!",
    ]
    menu = ["Home", "About the team", "", "Opening hours", "Prices and tickets", "", "", "", "Getting here", "Jobs", "Press office", "Contact", "Maps of the valley", "Shop", "Guided walks"]
    prose = [
        "The Old Mill", "Ann Example", "5 May 2020", "", PROSE, "They baked cookies and put them on the sill to cool.",
        "All rights reserved to the crown passed to the town, and the terms of service of each guard were read aloud.",
        "Her newsletter told subscribers to share what they had, and nobody asked about the privacy policy of the mill.",
    ]
    mixed = [*prose, PROSE[::-1], *menu[3:], notices[1]]
    pages = {1: (notices, None), 2: (menu, None), 3: (notices + menu, None), 4: (prose, prose), 5: (mixed, [*prose, PROSE[::-1], "", "", ""])}
    rows = [(i, "\n".join(page)) for i, (page, _) in pages.items()]
    found = quality_rules.keep_good_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.split("\n") for r in found} == {i: left for i, (_, left) in pages.items() if left}


def test_every_kind_of_notice_fails(spark):
    """The lines are made up for the test."""
    notices = [
        "Accept all cookies", "By using this site you consent to being counted.", "Join our mailing list", "Copyright 2020 Example Press",
        "Share on Facebook", "Find us on the usual networks", "Sign up for news from the valley", "Follow us", "Cookie settings",
        "Wir verwenden Cookies.", "Alle Rechte vorbehalten.", "Impressum", "Nous utilisons des cookies.", "Tous droits réservés", "Abonnez-vous !",
        "Datenschutzerklärung", "Nutzungsbedingungen", "Mentions légales", "Politique de confidentialité", "Conditions d'utilisation",
    ]
    lines_of = spark.createDataFrame([(n,) for n in notices], "line string")
    assert lines_of.where(quality_rules.keeps_line(lines_of["line"])).collect() == []


def test_fingerprints_and_groups(docs, rows, no_docs):
    def expected(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: expected(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.keep_one_per_group(docs).columns == docs.columns


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    other = base.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, i % 4, replace=False):
            other[i] ^= np.uint64(1) << np.uint64(bit)
    near, own = (set(zip(*map(np.ndarray.tolist, simhash.golay_keys(x, n)), strict=True)) for x, n in ((base, True), (other, False)))
    assert {i for i, _ in near & own} == set(range(400))


@pytest.mark.parametrize("shard_bytes", [substrings.SHARD_BYTES, 300])  # 300: most groups are larger than a shard
def test_passages_match_brute_force(docs, rows, no_docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    length = 150
    data = {i: (t or "").encode() for i, t, *_ in rows}
    times = Counter(b[p : p + length] for b in data.values() for p in range(len(b) - length + 1))
    found = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, length).collect()}
    for i, b in data.items():
        gone = bytearray(len(b))
        for p in range(len(b) - length + 1):
            if times[b[p : p + length]] > 1:
                gone[p : p + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        spans = sum(g and (not p or not gone[p - 1]) for p, g in enumerate(gone))
        r = found[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(b), sum(gone), spans, kept), i
    assert substrings.remove_repeated_passages(no_docs, length).count() == 0


def test_passages_go_from_400_bytes_on(spark, tmp_path):
    """Bytes count, not words: the shorter passage has 80 words too.  The texts are made up for the test."""
    long, short = "".join(f"a{i:03} " for i in range(80)), "".join(f"b{i:03} " for i in range(80))[:-1]
    texts = [f"x{long}y", f"u{long}v", f"x{short}y", f"u{short}v", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = substrings.documents_without_repeated_passages(spark, str(tmp_path)).collect()
    expected = [(402, 400, 1, "xy"), (402, 400, 1, "uv"), (401, 0, 0, texts[2]), (401, 0, 0, texts[3]), (0, 0, 0, "")]
    assert sorted(map(tuple, found)) == [(i, *counts, hashlib.sha256(kept.encode()).hexdigest()) for i, (*counts, kept) in enumerate(expected)]


def test_suffix_array_finds_every_repeat():
    rng = np.random.default_rng(1)
    for _ in range(100):
        text = np.append(rng.integers(1, rng.integers(3, 7), rng.integers(20, 200)), 0).astype(np.uint16)
        length = int(rng.integers(2, 12))
        strings = [tuple(text[i : i + length]) for i in range(len(text) - length + 1)]
        times = Counter(strings)
        assert substrings.repeats(text, length).tolist() == [times[s] > 1 for s in strings] + [False] * (length - 1)


def _one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def test_repeated_lines_match_brute_force(spark, docs, rows, no_docs):
    changed = [PROSE[:9] + "X" + PROSE[10:], PROSE[:9] + "Y" + PROSE[10:], PROSE[:40] + PROSE[41:], PROSE + "!", "?" + PROSE, PROSE + "??"]
    rows = [*((i, t) for i, t, *_ in rows), *((100 + i, f"{t}\nshort") for i, t in enumerate(changed))]
    earlier, expected = [], set()
    for i, text in rows:
        for n, line in enumerate((text or "").split("\n")):
            line = line.strip(" \t\r\x0b\f")
            if line:
                if any(line == e or min(len(line), len(e)) >= 30 and _one_edit(line, e) for e in earlier):
                    expected.add((i, n))
                earlier.append(line)
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    cleaned = lines.drop_repeated_lines(docs)
    assert cleaned.count() == docs.count() and sorted(cleaned.columns) == sorted([*docs.columns, "n_lines"])
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_short_lines_repeat_only_equal_ones(spark):
    texts = [(1, "Read more\nRoom 12\n\n-"), (2, " Read more\r\nRoom 13\n\nnew"), (3, "Read more")]
    found = lines.drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {
        1: (texts[0][1], 0), 2: ("Room 13\n\nnew", 1), 3: ("", 1)
    }


def test_encoding_equals_the_tokenizers_library(docs, rows, no_docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    definition = bpe.read_vocabulary(folder)
    found = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, definition), definition).collect()}
    assert {r.doc_id: r for r in bpe.encode_and_decode(docs, definition).collect()} == found
    for i, text, *_ in rows:
        assert found[i].ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].text == (text or "")
    assert bpe.encode(no_docs, definition).count() == 0
    cut = bpe.Vocabulary(definition)
    ids, _ = cut.encode(["🎉"])
    assert cut.decode(ids[:1], np.array([0, 1])) == [library.decode(ids[:1].tolist(), skip_special_tokens=False)]


def test_language_model_counts_and_sums_to_one(spark, docs, rows, no_docs):
    train = [(i, t) for i, t, *_ in rows if i % 5]
    words = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for _, t in train for w in words(t))
    total, smoothed = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = {r.doc_id: r for r in katz.score_texts(docs, docs.where("doc_id % 5 <> 0")).collect()}
    for i, text, *_ in rows:
        r, w = found[i], words(text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 0.5) / smoothed) for x in w))
    # Every continuation of a text: the scores of "a b" and of "a", without their end marks, give P(b | a).
    train = spark.createDataFrame([("a b a c",), ("a b b",), ("c a b a",), ("d",)], "text string")
    seen = ["a", "b", "c", "d", "zz"]  # zz stands for all unknown words
    texts = [(0, "")] + [(1 + i, w) for i, w in enumerate(seen)]
    one = {r.doc_id: 10**r.score for r in katz.score_texts(spark.createDataFrame(texts, "doc_id long, text string"), train).collect()}
    # P(end | start) + sum over w of P(w | start) = 1, where P(w) P(end | w) = one[w]; so sum all texts of up to n words.
    reach = [(i, " ".join(t)) for i, t in enumerate([(a, b) for a in seen for b in seen])]
    two = katz.score_texts(spark.createDataFrame(reach, "doc_id long, text string"), train).collect()
    assert 0 < sum(one.values()) + sum(10**r.score for r in two) < 1
    assert katz.score_texts(no_docs, no_docs).count() == 0


def plain_katz_scores(train: list[str | None], texts: list[str | None]) -> list[float]:
    """Every probability by its definition, from dictionaries of counts."""
    words = lambda t: [*(t or "").encode().lower().split(), "end"]
    count, follows = Counter(), {}
    for text in train:
        count.update(words(text))
        for before, after in zip(["start", *words(text)], words(text)):
            follows.setdefault(before, Counter())[after] += 1
    factor = katz.discounts(Counter(count.values()))
    pair_factor = katz.discounts(Counter(n for c in follows.values() for n in c.values()))
    left = lambda n, factors: n * factors[min(n, katz.DISCOUNTED + 1)]
    total = sum(count.values())
    taken = total - sum(left(n, factor) for n in count.values())
    mass = total if taken > 1e-9 else total + 0.5
    own = lambda w: (left(count[w], factor) if w in count else taken if taken > 1e-9 else 0.5) / mass

    def chance(before, after):
        if before not in follows:
            return own(after)
        seen = follows[before]
        times = sum(seen.values())
        off = times - sum(left(n, pair_factor) for n in seen.values())
        scale = 1 if off > 1e-9 else (times - 0.5) / times
        if after in seen:
            return scale * left(seen[after], pair_factor) / times
        return (off if off > 1e-9 else 0.5) / times * own(after) / (1 - sum(map(own, seen)))

    return [sum(math.log10(chance(b, a)) for b, a in zip(["start", *words(t)], words(t))) for t in texts]


@pytest.mark.parametrize("held", [(1_000_000, 1_000_000), (12, 5), (40, 0)])
def test_scores_equal_a_plain_backoff_model(spark, docs, rows, held, monkeypatch):
    monkeypatch.setattr(katz, "SHIPPED_WORDS", held[0])
    monkeypatch.setattr(katz, "SHIPPED_PAIRS", held[1])
    fixed = [(100 + i, "ever after ever after", None, None, 0) for i in range(20)]  # no count after "after" is discounted
    both = docs.union(spark.createDataFrame([*fixed, (200, "after dawn", None, None, 0)], docs.schema))
    everything = [*rows, *fixed, (200, "after dawn")]
    expected = plain_katz_scores([t for i, t, *_ in everything if i % 5], [t for _, t, *_ in everything])
    found = {r.doc_id: r.score for r in katz.score_texts(both, both.where("doc_id % 5 <> 0")).collect()}
    assert [found[i] for i, *_ in everything] == pytest.approx(expected)


def test_scores_do_not_depend_on_which_counts_the_workers_hold(docs, monkeypatch):
    score = lambda: katz.score_texts(docs, docs.where("doc_id % 5 <> 0")).orderBy("doc_id").toPandas()
    whole = score()
    monkeypatch.setattr(katz, "SHIPPED_WORDS", 12)
    monkeypatch.setattr(katz, "SHIPPED_PAIRS", 5)
    joined = score()
    assert (whole.n_known == joined.n_known).all()
    assert np.allclose(whole.score, joined.score) and np.allclose(whole.base_score, joined.base_score)


def test_a_rare_word_after_the_first_frequent_one_counts_once(spark, monkeypatch):
    train = spark.createDataFrame([("a b a c",), ("a b a",), ("a d",)], "text string")
    texts = spark.createDataFrame([(0, "a b"), (1, "b"), (2, "c b d"), (3, "a zz")], "doc_id long, text string")
    score = lambda: katz.score_texts(texts, train).orderBy("doc_id").toPandas()
    whole = score()
    monkeypatch.setattr(katz, "SHIPPED_WORDS", 1)  # "a", besides the marks
    joined = score()
    assert joined.n_known.tolist() == whole.n_known.tolist() == [3, 2, 4, 2]
    assert np.allclose(whole.score, joined.score) and np.allclose(whole.base_score, joined.base_score)


def test_frequent_entries_are_found_and_small_numbers_stay_small():
    rng = np.random.default_rng(3)
    keys = np.unique(np.append(rng.integers(-(1 << 63), 1 << 62, 5000), np.arange(3000)))  # made-up hashes and pair keys
    held, other = keys[::2], keys[1::2]
    places = katz.Places(held)
    assert (places.find(held) == np.arange(len(held))).all() and (places.find(other) == -1).all()
    assert (katz.Places(held[:0]).find(other) == -1).all()
    for numbers in (np.arange(200), np.array([0, 1 << 40]), np.arange(0)):
        assert (katz._unpack(katz._pack(numbers)) == numbers).all()
    assert len(katz._pack(np.arange(200))) < 2 * 200


def test_sampling_meets_the_targets(spark, docs, no_docs):
    rng = random.Random(4)
    text = lambda n: " ".join(["word"] * n)
    rows = [(i, text(rng.randint(5, 20)), rng.choice("ab"), "s0" if i % 3 else f"s{i % 5}") for i in range(3000)]
    found = mixing.sampling(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), 0.5, 0.4).toPandas()
    weight = found.n_tokens * found.probability
    assert weight.sum() == pytest.approx(0.4 * found.n_tokens.sum(), rel=0.01)
    for dimension in ("source", "lang"):
        target = found.groupby(dimension).n_tokens.sum() ** 0.5
        assert np.allclose(weight.groupby(found[dimension]).sum() / weight.sum(), target / target.sum(), atol=0.01)
    assert found.n_tokens[found.sampled].sum() == pytest.approx(weight.sum(), rel=0.1)
    odd = mixing.sampling(docs).toPandas()
    assert len(odd) == docs.count() and odd.probability.between(0, 1).all() and not odd.sampled[odd.n_tokens == 0].any()
    assert mixing.sampling(no_docs).count() == 0


def test_line_model_tells_junk_from_prose_it_has_not_seen(spark, docs, no_docs):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(200)]
    good = lambda: " ".join(rng.choices(words, k=12)).capitalize() + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choices(words, k=12))
    text = lambda label: "\n".join([good(), *((good if label else bad)() for _ in range(rng.randint(2, 5)))])
    labels = np.array([i % 3 > 0 for i in range(300)], dtype=float)
    texts = [text(label) for label in labels]
    model = line_quality.learn(texts[:150], labels[:150])
    found = line_quality.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).toPandas()
    held_out = found.set_index("doc_id").score.sort_index()[150:]
    assert ((held_out >= 0.5) == labels[150:]).mean() > 0.98
    odd = line_quality.score(docs, model).toPandas()
    assert len(odd) == docs.count() and odd.score.between(0, 1).all()
    assert line_quality.score(no_docs, line_quality.learn([], np.empty(0))).count() == 0


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(6)
    good, steps = rng.normal(size=4), rng.normal(size=(2, 2))
    paths = [[p >> i & 1 for i in range(4)] for p in range(16)]
    weight = np.array([np.exp(sum(good[i] * s[i] for i in range(4)) + sum(steps[a, b] for a, b in zip(s, s[1:]))) for s in paths])
    expected = (weight[:, None] * np.array(paths)).sum(axis=0) / weight.sum()
    found, _ = line_quality.forward_backward(np.append(good, 1.5), steps, np.array([4, 1]))
    assert np.allclose(found, [*expected, 1 / (1 + np.exp(-1.5))])

