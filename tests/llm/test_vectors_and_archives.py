"""Vector links and web archives, against brute force over small made-up rows."""

import gzip
import hashlib

import numpy as np

from cardflow.llm import embeddings, warc


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + 0.05 * rng.normal(size=16)).tolist(), i % 2) for i in range(400)]
    rows += [(400 + i, rows[3][1], 1) for i in range(20)]  # copies
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, []]
    rows += [(500 + i, v, 1) for i, v in enumerate(odd)] + [(600, rows[3][1], None)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93
    ).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows[:420]}
    label = {i: x for i, _, x in rows}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.93] for i in unit}
    got = sum(found[i].n_links for i in unit)
    assert 0.98 * sum(map(len, links.values())) <= got <= sum(map(len, links.values()))
    assert all(found[i].n_links <= len(links[i]) for i in unit)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in [*range(500, 506), 600])
    empty = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embeddings.near_duplicate_vectors(empty).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + "héllo\r\n\r\nWARC/1.0\r\n" * 20
    rows = [(5, "u5", page), (2, "u2", page), (9, None, page), (3, "u3", "short"), (4, "u4", "short"), (6, "u6", None), (7, "u\n7", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"))
    found = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, str(tmp_path / "a")).where("kind = 'record'").collect()}
    assert found.keys() == {r[0] for r in rows}
    for i, _, html in rows:
        data, copy = (html or "").encode(), i in (5, 9)
        assert found[i].record_type == ("revisit" if copy else "response")
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert found[i].refers_to == ("<urn:page:2>" if copy else None)
        assert found[i].payload == (None if copy else data)
    warc.write_archives(pages.where("false"), str(tmp_path / "b"))
    assert warc.read_archives(spark, str(tmp_path / "b")).count() == 0


def record(body: bytes) -> bytes:
    digest = hashlib.sha256(body).hexdigest().encode()
    return b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha256:%b\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (digest, len(body), body)


def read(data: bytes) -> tuple[list[bytes], int]:
    found = list(warc.salvage(data))
    return [f[4] for f in found if f[0] == "record"], sum(f[2] - f[1] for f in found if f[0] == "gap")


def test_salvage_recovers_what_follows_damage():
    """The damage is made up for the test: changed bytes, a wrong length, a cut, noise."""
    bodies = [b"first " * 30, b"second " * 30, b"third " * 30]
    records = [record(b) for b in bodies]
    assert read(b"".join(records)) == (bodies, 0)
    for damage in (lambda r: r.replace(b"second", b"sec0nd", 1), lambda r: r.replace(b"Length: ", b"Length: 9"), lambda r: r[: len(r) // 2]):
        broken = damage(records[1])
        found, gap = read(records[0] + broken + records[2])
        assert found == [bodies[0], bodies[2]] and len(broken) - 4 <= gap <= len(broken)
    members = [gzip.compress(r) for r in records]
    assert read(b"".join(members)) == (bodies, 0)
    half = members[1][: len(members[1]) // 2]
    assert read(members[0] + half + members[2]) == ([bodies[0], bodies[2]], len(half))
    assert read(b"noise") == ([], 5) and read(b"") == ([], 0)


def test_salvage_passes_over_a_long_damaged_first_member():
    """The damage is made up for the test: the first member's leading bytes are changed."""
    bodies = [np.random.default_rng(9).bytes(5000).hex().encode(), b"second " * 30, b"third " * 30]
    members = [gzip.compress(record(b)) for b in bodies]
    broken = b"\0" * 10 + members[0][10:]
    assert read(broken + members[1] + members[2]) == (bodies[1:], len(broken))
    assert read(broken + record(bodies[1]) + members[2]) == (bodies[1:], len(broken))
    assert read(record(bodies[1]) + broken + members[2]) == (bodies[1:], len(broken))
