"""Conversation repair against a search over all edits, on made-up turns with faults."""

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from cardflow.llm import conversations

SPACE = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn int, role string, text string, audit string, h long"


def _expected(turns):
    """Faults, edits and repaired lines of one conversation, worked out by trying every edit."""
    faults, seen = [], set()
    for role, text in turns:
        rest = text.rstrip(SPACE)
        faults.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(maxsize=None)
    def best(at, last):
        """(cost, letters, lines) to the end from turn ``at`` on, after a turn of initial ``last``."""
        due = "assistant" if last == "u" else "user"
        options = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        if at == len(turns):
            if last in ("u", "s"):
                cost, letters, lines = best(at, due[0])
                options.append((cost + 2, "I" + letters, (f"{due}:", *lines)))
            return min(options)
        role, text = turns[at]
        edits = [("D", 3, last, ())]
        if faults[at] in ("", "truncated"):
            more = faults[at] == "truncated"
            edits.append(("R", 2 + more, due[0], (f"{due}:{text}",)))
            if (last, role[:1]) in {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}:
                edits.append(("K", more, role[0], (f"{role}:{text}",)))
        for letter, cost, after, lines in edits:
            rest = best(at + 1, after)
            options.append((cost + rest[0], letter + rest[1], lines + rest[2]))
        # an insertion is followed by an edit of this turn, or by another one
        for inserted in (1, 2):
            state, new = last, ()
            for _ in range(inserted):
                role_due = "assistant" if state == "u" else "user"
                state, new = role_due[0], (*new, f"{role_due}:")
            for letter, cost, after, lines in _edits_after(turns[at], faults[at], state):
                rest = best(at + 1, after)
                options.append((2 * inserted + cost + rest[0], "I" * inserted + letter + rest[1], new + lines + rest[2]))
        return min(options)

    cost, letters, lines = best(0, "")
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def _edits_after(turn, fault, last):
    role, text = turn
    due = "assistant" if last == "u" else "user"
    edits = [("D", 3, last, ())]
    if fault in ("", "truncated"):
        edits.append(("R", 2 + (fault == "truncated"), due[0], (f"{due}:{text}",)))
        if (last, role[:1]) in {("s", "u"), ("u", "a"), ("a", "u")}:
            edits.append(("K", int(fault == "truncated"), role[0], (f"{role}:{text}",)))
    return edits


def _made_up(rng):
    """Invented turns: mostly an alternation, with wrong roles, repeats, blanks and cut texts."""
    rows = []
    for conv_id in range(150):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 13])):
            role = rng.choice(["user", "assistant"][turn % 2 :][:1] * 4 + ["user", "assistant", "system", "tool", "", None])
            text = rng.choice([f"Line {turn}.", f"Line {turn}.", "Why?", "cut off", "", " \n", None, "End! ", "Done. \t"])
            rows.append((conv_id, turn if rng.random() < 0.9 else turn + 3, role, text, "K", 1))
    return rows


@pytest.mark.parametrize("segment_bits", [1, 12])
def test_reports_equal_a_full_search(spark, monkeypatch, segment_bits):
    monkeypatch.setattr(conversations, "SEGMENT_BITS", segment_bits)
    rows = {(r[0], r[1]): r for r in _made_up(random.Random(segment_bits))}.values()  # one row for each turn number
    rows = [*rows, (500, None, "user", "No number.", None, None), (500, 4, "assistant", "Yes.", None, None),
            (None, 1, "user", "No conversation.", None, None), (501, None, None, None, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*range(150), 500, 501, 777]], "conv_id long")
    grouped = defaultdict(list)
    for conv_id, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        grouped[conv_id].append((turn, role or "", text or ""))
    found = conversations.repair_report(turns, ids).collect()
    assert len(found) == 153
    for row in found:
        group = grouped.get(row.conv_id, [])
        numbers = {t for t, *_ in group} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        assert tuple(row)[1:] == (gaps, *_expected([t[1:] for t in group])), (row.conv_id, group)
        assert re.fullmatch("[DIKR]*", row.audit)


def test_rows_that_repeat_a_turn(spark):
    rows = [(1, 0, "user", "Hello.", "", 0)] * 3 + [(1, 1, "assistant", "Hi.", "", 0)]
    row = conversations.find_edits(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.duplicate, row.illegal, row.cost, row.audit, row.gaps) == (2, 2, 6, "KDDK", 0)


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, ["user", "assistant"][i % 2], f"Turn {i}.", "", 0) for i in range(20_000) if i != 9_001]
    turns = spark.createDataFrame(rows, SCHEMA)
    edits = conversations.find_edits(turns)
    row = edits.first()
    assert (row.cost, row.gaps, row.audit) == (2, 1, "K" * 9001 + "I" + "K" * 10_998)
    repaired = conversations.apply_edits(turns, edits)
    assert repaired.count() == 20_000
    assert repaired.where("text = ''").first().position == 9_002
    none = turns.limit(0)
    assert conversations.repair_report(none, none).collect() == []
