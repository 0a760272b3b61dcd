"""Repairs the structure of conversations: cheapest edits to an alternation of turns.

A sound conversation is empty or has an optional system turn and then pairs of a user and an
assistant turn.  Read turn by turn, it is in one of four states: nothing yet, or the last
role.  Every turn is kept, given the role that is due, or deleted, and empty turns may be
inserted.  Costs are carried in vectors with one entry for each state.

As in Hirschberg's method, no table of all turns is kept.  A vector from the start and one
from the end meet in the middle and fix the state there; both halves are then treated alike.
Long conversations are cut into segments first, whose vectors are worked out by different
tasks, so only the states at their borders are settled in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 12  # a segment has at most 2**12 turns
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
DUE = [USER, USER, ASSISTANT, USER]  # the role that an insertion or a change gives in each state
AT_END = [0, 2, 1, 0]  # insertions that complete a conversation ending in each state
MAY_FOLLOW = {SYSTEM: {START}, USER: {START, SYSTEM, ASSISTANT}, ASSISTANT: {USER}}
SOUND = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}

Front = tuple[tuple[int, int] | None, ...]


def _parts(code: str) -> tuple[int, int]:
    """The role (START: another one) and the fault of a turn, from its hexadecimal digit."""
    return divmod(int(code, 16), 4)


@lru_cache(maxsize=None)
def _steps(code: str, before: int) -> dict[int, tuple[int, str]]:
    """The cheapest edits, and of these the first by letters, that lead past one turn to each state."""
    role, fault = _parts(code)
    found, state = {}, before
    for inserted in range(4):
        edits = [("D", state)]
        if fault in (FINE, TRUNCATED):
            edits.append(("R", DUE[state]))
            if state in MAY_FOLLOW.get(role, ()):
                edits.append(("K", role))
        for edit, after in edits:
            cost = inserted * EDIT_COSTS["I"] + EDIT_COSTS[edit] + (fault == TRUNCATED and edit != "D")
            found[after] = min(found.get(after, (99, "")), (cost, "I" * inserted + edit))
        state = DUE[state]
    return found


@lru_cache(maxsize=None)
def _advance(front: Front, code: str) -> tuple[int, Front]:
    """The vector one turn further, and what was taken off its costs.

    Each state has its cost and the rank of its edits among those of all states, by letters.
    No two states share their edits, and none of them starts with another's, since all end
    with an edit of the same turn.  So ranks decide between equal costs.
    """
    found = {}
    for before, entry in enumerate(front):
        for after, (cost, edits) in _steps(code, before).items() if entry else ():
            option = (entry[0] + cost, entry[1], edits)
            found[after] = min(found.get(after, option), option)
    ranks = {state: rank for rank, state in enumerate(sorted(found, key=lambda s: found[s][1:]))}
    least = min(cost for cost, *_ in found.values())
    return least, tuple((found[s][0] - least, ranks[s]) if s in found else None for s in range(4))


@lru_cache(maxsize=None)
def _retreat(rest: tuple[float, ...], code: str) -> tuple[float, ...]:
    """Costs from each state to the end, one turn earlier; relative to the least."""
    costs = [min(cost + rest[after] for after, (cost, _) in _steps(code, before).items()) for before in range(4)]
    return tuple(cost - min(costs) for cost in costs)


def _forward(codes: str, state: int) -> tuple[int, Front]:
    taken, front = 0, tuple((0, 0) if s == state else None for s in range(4))
    for code in codes:
        least, front = _advance(front, code)
        taken += least
    return taken, front


def cheapest_edits(codes: str, before: int, after: int) -> str:
    """The letters of the cheapest edits (first by letters among equals) that lead from one state to another."""
    if len(codes) < 2:
        return _steps(codes, before)[after][1] if codes else ""
    half = len(codes) // 2
    _, front = _forward(codes[:half], before)
    rest = tuple(0.0 if s == after else float("inf") for s in range(4))
    for code in reversed(codes[half:]):
        rest = _retreat(rest, code)
    middle = min((entry[0] + rest[s], entry[1], s) for s, entry in enumerate(front) if entry)[2]
    return cheapest_edits(codes[:half], before, middle) + cheapest_edits(codes[half:], middle, after)


def _outline(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each segment and state before it, the cost of every state after it and its rank."""
    for batch in batches:
        vectors = []
        for codes in batch["codes"]:
            flat = []
            for state in range(4):
                taken, front = _forward(codes, state)
                flat += [n for entry in front for n in ((taken + entry[0], entry[1]) if entry else (-1, -1))]
            vectors.append(flat)
        ends = batch["codes"].str[-1]
        yield pd.DataFrame({"conv_id": batch["conv_id"], "segment": batch["segment"], "ends": ends, "vectors": vectors})


def _borders(segments: list) -> list[tuple[int, int]]:
    """The states before and after each segment of a conversation."""
    front, origins = {START: (0, 0)}, []
    for segment in segments:
        found, flat = {}, segment["vectors"]
        for before, (cost, rank) in front.items():
            for after in range(4):
                more, inner = flat[8 * before + 2 * after : 8 * before + 2 * after + 2]
                option = (cost + more, rank, inner, before)
                if more >= 0:
                    found[after] = min(found.get(after, option), option)
        order = sorted(found, key=lambda s: found[s][1:3])
        front = {state: (found[state][0], order.index(state)) for state in found}
        origins.append({state: option[3] for state, option in found.items()})
    state = min((cost + 2 * AT_END[s], rank, s) for s, (cost, rank) in front.items())[2]
    borders = []
    for origin in reversed(origins):
        borders.append((origin[state], state))
        state = origin[state]
    return borders[::-1]


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, segments in zip(batch["conv_id"], batch["segments"], strict=True):
            last, left = "", len(segments)
            for segment, (before, after) in zip(segments, _borders(segments), strict=True):
                left -= 1
                rows.append((conv_id, segment["segment"], before, after, last, left == 0))
                last = segment["ends"]
        yield pd.DataFrame(rows, columns=["conv_id", "segment", "before", "after", "previous", "is_last"])


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv_id, segment, codes, before, after, previous, is_last in batch.itertuples(index=False):
            turns = [_parts(code) for code in previous + codes]
            pairs = zip(turns, turns[1:], strict=False)
            illegal = sum((role, following) not in SOUND for (role, _), (following, _) in pairs)
            faults = [fault for _, fault in turns[len(previous):]]
            edits = cheapest_edits(codes, before, after)
            truncated = sum(f == TRUNCATED and e != "D" for f, e in zip(faults, edits.replace("I", ""), strict=True))
            edits += "I" * AT_END[after] * is_last
            cost = truncated + sum(edits.count(edit) * cost for edit, cost in EDIT_COSTS.items())
            rows.append((conv_id, segment, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, cost, edits))
        yield pd.DataFrame(rows, columns=["conv_id", "segment", "blank", "duplicate", "truncated", "illegal", "cost", "edits"])


def _order() -> list[Column]:
    """The order of a conversation's turns; those that share a number are told apart by hashes."""
    return [F.col("turn"), F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text")]


def _clean(turns: DataFrame) -> DataFrame:
    text = [F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text")]
    return turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.col("turn").cast("long"), *text)


def find_edits(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns(conv_id, turn, role, text)`` and the edits that repair it.

    Turns are taken in the order of ``turn``, nulls first.  Returns ``conv_id``, ``gaps``
    (numbers missing between the least and the greatest), ``blank`` turns, ``duplicate``
    ones (role and text seen earlier), ``truncated`` ones (without ``.``, ``!`` or ``?`` at
    the end), ``illegal`` neighbours, the ``cost`` of the edits and their letters in order,
    ``audit``: D for delete, I for insert, K for keep, R for a changed role.

    A turn counts for its first fault only; blank and duplicate ones must go.  Null roles and
    texts are empty.  Turns without ``conv_id`` are left out, other columns ignored.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    role = F.instr(F.lit("sua"), F.substring("role", 1, 1)) * (F.col("role") != "").cast("int")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(FINE)
    )
    number, first, second = _order()
    rows = _clean(turns).select("conv_id", number, first.alias("h"), second.alias("i"), role.alias("role"), fault.alias("fault"))
    order = ["conv_id", "turn", "h", "i"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()

    firsts = rows.groupBy("conv_id", "h", "i").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("is_first").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    coded = rows.join(firsts, "place", "left").select(
        "conv_id", "place", F.shiftright("place", SEGMENT_BITS).alias("segment"), F.hex(F.col("role") * 4 + fault).alias("code")
    )
    codes = F.array_sort(F.collect_list(F.struct("place", "code")))["code"]
    segments = coded.groupBy("conv_id", "segment").agg(F.array_join(codes, "").alias("codes")).checkpoint()

    outline = segments.mapInPandas(_outline, f"conv_id {kind}, segment long, ends string, vectors array<long>")
    listed = F.array_sort(F.collect_list(F.struct("segment", "ends", "vectors"))).alias("segments")
    states = outline.groupBy("conv_id").agg(listed).mapInPandas(
        _settle, f"conv_id {kind}, segment long, before int, after int, previous string, is_last boolean"
    )
    joined = segments.join(states, ["conv_id", "segment"])
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    pieces = joined.mapInPandas(
        _edit, f"conv_id {kind}, segment long, {''.join(f'{name} long, ' for name in counts)}edits string"
    )
    edits = F.array_sort(F.collect_list(F.struct("segment", "edits")))["edits"]
    found = pieces.groupBy("conv_id").agg(*[F.sum(name).alias(name) for name in counts], F.array_join(edits, "").alias("audit"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    return rows.groupBy("conv_id").agg(gaps).join(found, "conv_id").select("conv_id", "gaps", *counts, "audit")


def apply_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``position`` (from 1), ``role``, ``text``, by the ``audit`` of ``find_edits``.

    The rows of a conversation stand together and in order.  They pass one task in turn, so
    memory does not grow with their number.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    number, first, second = _order()
    rows = _clean(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), number, "role", "text", first.alias("h"), second.alias("i"))
    heads = edits.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[2:]])
    order = ["conv_id", F.col("audit").isNull(), "turn", "h", "i"]
    ordered = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "audit", "role", "text")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        audit, at, state, position = "", 0, START, 0
        for batch in batches:
            out = []

            def add(role: str, text: str) -> None:
                nonlocal position
                position += 1
                out.append((conv_id, position, role, text))

            for conv_id, head, role, text in batch.itertuples(index=False):
                if isinstance(head, str):
                    audit, at, state, position = head, 0, START, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "R":
                        state = DUE[state]
                        add(ROLES[state], text)
                    elif edit == "K":
                        state = "sua".index(role[0]) + 1
                        add(role, text)
                while audit[at : at + 1] == "I":
                    state, at = DUE[state], at + 1
                    add(ROLES[state], "")
            yield pd.DataFrame(out, columns=["conv_id", "position", "role", "text"])

    return ordered.mapInPandas(repair, f"conv_id {kind}, position long, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """``repaired_sha256`` of each conversation as ``apply_edits`` returns it: lines of ``role:text``."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, running = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in batch.itertuples(index=False):
                if position == 1:
                    done += [(current, running.hexdigest())] if running else []
                    current, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
        if running:
            yield pd.DataFrame([(current, running.hexdigest())], columns=["conv_id", "repaired_sha256"])

    return repaired.mapInPandas(digest, f"conv_id {kind}, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``find_edits`` and the digest of the repaired turns for every id in ``conversations(conv_id)``.

    A conversation without turns has zeros, no edits and the digest of an empty text.
    """
    edits = find_edits(turns).checkpoint()
    done = digests(apply_edits(turns, edits))
    found = conversations.select("conv_id").distinct().join(edits, "conv_id", "left").join(done, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in edits.columns[1:-1]]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), digest)
