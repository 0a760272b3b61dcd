"""Byte-pair encoding and decoding with a given vocabulary.

The encoding of a word ends in some last token, and what stands before that token is
encoded as if it stood alone.  So one token per prefix, its last one, describes the
encodings of all prefixes.  The distinct words of a batch go into a trie, and a
depth-first walk finds the last token of every node once, from those of its ancestors:
words that share a prefix share that work.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.session import configure

# The split of byte-level vocabularies: contractions, then words, numbers and marks with
# the space before them, then white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same split for texts of Latin letters, where the built-in module agrees and is faster.
LATIN = re.compile(r"[\t\n\r -~\u00c0-\u024f]*")
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
SINGLE_BYTES = [bytes([b]) for b in range(256)]
CACHED_WORDS = 300_000  # encodings a worker keeps; beyond it starts afresh
DECODED_ROWS = 500  # rows decoded at a time


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others, in order, as
    the characters from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """A byte-level vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        symbols = _byte_of_symbol()
        to_bytes = lambda token: bytes(symbols[c] for c in token)
        model, self.special = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in model["vocab"].items() if t not in self.special}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(to_bytes(a), to_bytes(b)): n for n, (a, b) in enumerate(pairs)}
        self.halves = {a + b: (n, a, b) for (a, b), n in reversed(self.ranks.items())}
        self.longest = max(map(len, self.ids))
        tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        in_order = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._token_bytes = np.frombuffer(b"".join(in_order), dtype=np.uint8)
        self._token_ends = np.cumsum([0, *map(len, in_order)])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._adjacent: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Starts the encodings afresh: word n has the ids from ``_ends[n]`` to ``_ends[n + 1]``."""
        self._encoded, self._ids, self._ends = {}, array("i"), array("q", [0])
        for text, number in self.special.items():
            self._add(text, [number])

    def _add(self, word: str, ids: list[int]) -> None:
        self._encoded[word] = len(self._encoded)
        self._ids.extend(ids)
        self._ends.append(len(self._ids))

    def merge(self, word: bytes) -> list[bytes]:
        """Plain merging: the pair of lowest rank first, the leftmost of equals."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stand_together(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens can follow each other in an encoding, or with an empty
        ``left``, whether a token encodes itself."""
        known = self._adjacent.get((left, right))
        if known is None:
            if len(self._adjacent) > CACHED_WORDS:
                self._adjacent.clear()
            known = self._no_merge_between(left, right) if left else self.merge(right) == [right]
            self._adjacent[left, right] = known
        return known

    def _no_merge_between(self, left: bytes, right: bytes) -> bool:
        """Undoes merges, the latest first, and looks each time whether the two parts at
        the border would have merged before they became part of something larger."""
        until, none = len(self.ranks), (-1, b"", b"")
        while True:
            if self.ranks.get((left, right), until) < until:
                return False
            (made_left, _, tail), (made_right, head, _) = self.halves.get(left, none), self.halves.get(right, none)
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                until, left = made_left, tail
            else:  # of equal merges the left one comes first, so an equal rank counts here
                until, right = made_right + 1, head

    def _walk(self, trie: dict) -> None:
        """Encodes every word of the trie, whose nodes map a byte to a child and None to a word."""
        last, known, tokens = [b""], self._adjacent, self.ids  # last: the last token at each depth
        stack = [(b"", trie)]
        while stack:
            path, node = stack.pop()
            depth = len(path)
            if depth:
                del last[depth:]
                for start in range(depth - 1, max(-1, depth - self.longest - 1), -1):
                    token = path[start:]
                    if token in tokens:
                        pair = last[start], token
                        if known[pair] if pair in known else self.stand_together(*pair):
                            last.append(token)
                            break
            for byte, below in node.items():
                if byte is not None:
                    stack.append((path + byte, below))
            if None in node:
                ids, at = [], depth
                while at:
                    ids.append(tokens[last[at]])
                    at -= len(last[at])
                self._add(node[None], ids[::-1])

    def _learn(self, words: set[str]) -> None:
        """Encodes those of the words that aren't known yet."""
        new = words - self._encoded.keys()
        if len(self._encoded) + len(new) > CACHED_WORDS:
            self._forget()
            new = words - self._encoded.keys()
        gc.disable()  # the trie has no cycles, and looking for some takes as long as building it
        trie: dict = {}
        for word in new:
            node = trie
            for byte in map(SINGLE_BYTES.__getitem__, word.encode()):
                below = node.get(byte)
                if below is None:
                    below = node[byte] = {}
                node = below
            node[None] = word
        self._walk(trie)
        gc.enable()

    def pieces(self, text: str) -> list[str]:
        """The words of a text; special tokens that it spells out are words of their own."""
        split = LATIN_WORDS.findall if LATIN.fullmatch(text) else WORDS.findall
        if not any(token in text for token in self.special):
            return split(text)
        parts = self.special_split.split(text)
        return list(chain.from_iterable([p] if p in self.special else split(p) for p in parts))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and where each text ends (from 0)."""
        split = list(map(self.pieces, texts))
        self._learn(set(chain.from_iterable(split)))
        counts = np.cumsum([0, *map(len, split)])
        numbers = np.fromiter(map(self._encoded.__getitem__, chain.from_iterable(split)), np.int64, counts[-1])
        ids, ends = _gather(np.array(self._ids, dtype=np.int32), np.array(self._ends), numbers)
        return ids, ends[counts]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of token ids, given as ``encode`` returns them; bytes that are not
        UTF-8 become replacement characters."""
        data, borders = _gather(self._token_bytes, self._token_ends, ids)
        at = borders[ends]
        return [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(at, at[1:])]


def _gather(values: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[ends[n]:ends[n + 1]]`` for all wanted n, in one array, and their ends."""
    starts = ends[wanted]
    borders = np.zeros(len(wanted) + 1, dtype=np.int64)
    np.cumsum(ends[wanted + 1] - starts, out=borders[1:])
    places = np.arange(borders[-1])
    places += np.repeat(starts - borders[:-1], np.diff(borders))
    return values[places], borders


@lru_cache(maxsize=2)
def _vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _in_chunks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[list]:
    """The values in runs of limited size, so that a batch of long texts stays small."""
    run, size = [], 0
    for value in column:
        value = value.as_py()
        run.append(value)
        size += len(value or ())
        if size >= max_bytes:
            yield run
            run, size = [], 0
    yield run


def read_vocabulary(folder: str) -> str:
    """The content of the 50,257-token byte-level vocabulary file in ``folder``."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, keep: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in _in_chunks(batch.column("text")):
            ids, ends = vocabulary.encode([t or "" for t in texts])
            rows = batch.slice(at, len(texts)).select(keep)
            at += len(texts)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))], [*keep, "ids"]
            )


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, DECODED_ROWS):
            rows = batch.slice(at, DECODED_ROWS)
            column = rows.column("ids")
            ends = np.cumsum([0, *(n or 0 for n in pc.list_value_length(column).to_pylist())])
            texts = vocabulary.decode(column.flatten().to_numpy(), ends)
            decoded = pa.array(texts, mask=np.array(column.is_null()))
            yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "text"])


IDS = T.StructField("ids", T.ArrayType(T.IntegerType()))
TEXT = T.StructField("text", T.StringType())


def encode(docs: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``ids``, the token ids of ``text``.

    ``definition`` is the content of a vocabulary file.  Null and empty texts give an
    empty array.  Special tokens spelled out in a text are encoded as such.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # a vocabulary file: a few MB
    return docs.select(*keep, "text").mapInArrow(
        lambda batches: _encode_batches(batches, _vocabulary(shared.value), list(keep)),
        T.StructType([*docs.select(*keep).schema, IDS]),
    )


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` with ``text``, decoded from ``ids`` (null: null)."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    return encoded.mapInArrow(
        lambda batches: _decode_batches(batches, _vocabulary(shared.value)), T.StructType([*encoded.schema, TEXT])
    )


def encode_and_decode(docs: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What ``decode(encode(docs))`` returns, with one Python worker per task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        return _decode_batches(_encode_batches(batches, vocabulary, list(keep)), vocabulary)

    return docs.select(*keep, "text").mapInArrow(run, T.StructType([*docs.select(*keep).schema, IDS, TEXT]))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for all ``documents``.

    The vocabulary comes from the folder named in the environment variable TOKENIZER_DIR.
    """
    definition = read_vocabulary(os.environ["TOKENIZER_DIR"])
    docs = configure(spark).read.parquet(f"{source_dir}/documents.parquet")
    found = encode_and_decode(docs, definition)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )

