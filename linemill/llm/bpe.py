"""Byte-pair encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. In each round every word merges its
lowest-ranked pair, wherever it occurs in the word; ranks come from a binary search over the
sorted keys of all mergeable pairs. The vocabulary is a tokenizers JSON file whose words end
in a suffix such as ``</w>``; ids and decoded text equal those of the tokenizers library.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linemill.llm.batches import map_texts
from linemill.llm.encoding import WordEncoder, byte_letters, cut_ids

NO_RANK = np.iinfo(np.int32).max


class MergeRounds(WordEncoder):
    """A word encoder that merges in numpy, and the decoder of its ids."""

    def prepare(self, parsed: dict) -> None:
        vocab, letters = self.vocab, byte_letters()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in parsed["model"]["merges"]]
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)[order]
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + self.suffix] for c in letters], np.int32)
        self.ends_word = np.zeros(self.size, bool)
        self.ends_word[[i for t, i in vocab.items() if t.endswith(self.suffix)]] = True
        self.strings = np.empty(1 + max(*vocab.values(), *self.special.values()), object)
        for token, i in {**vocab, **self.special}.items():
            self.strings[i] = token

    def look_up(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the merged id of each pair of symbols; ``NO_RANK`` where none merges."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & together, self.ranks[at], NO_RANK), self.merged[at]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each non-empty word, found in merge rounds over all words at once."""
        if not words:
            return []
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        raw = np.frombuffer(b"".join(coded), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbol = self.inner[raw]
        symbol[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        # rank and result of the pair that begins at each symbol; one more symbol closes the array
        after, same = np.append(symbol[1:], 0), np.append(owner[1:], -1) == owner
        rank, result = self.look_up(symbol, after, same)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(symbol)))
            ready = lowest == NO_RANK
            done.append((owner[ready], symbol[ready]))
            hits = np.flatnonzero((rank == lowest) & ~ready)
            # in a run such as "aaa" the pair overlaps itself: every other one merges, from the left
            places = np.arange(len(hits))
            first = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) != 1, places, 0))
            hits = hits[(places - first) % 2 == 0]
            symbol[hits] = result[hits]
            keep = ~ready
            keep[hits + 1] = False
            stale = np.zeros(len(symbol), bool)
            stale[hits] = stale[hits[hits > 0] - 1] = True
            symbol, owner, rank, result, stale = symbol[keep], owner[keep], rank[keep], result[keep], stale[keep]
            changed = np.flatnonzero(stale)
            following = np.minimum(changed + 1, max(len(symbol) - 1, 0))
            same = (owner[changed] == owner[following]) & (following != changed)
            rank[changed], result[changed] = self.look_up(symbol[changed], symbol[following], same)
        owner = np.concatenate([o for o, _ in done])
        ids = np.concatenate([s for _, s in done])[np.argsort(owner, kind="stable")]
        return cut_ids(ids.astype(self.dtype), self.ends_word)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids`` joined by spaces, as a tokenizer without a decoder writes them."""
        return " ".join(self.strings[ids].tolist())


@lru_cache(maxsize=2)
def merge_rounds(spec: str) -> MergeRounds:
    """One merge table, with the words it knows, for all tasks of a Python worker."""
    return MergeRounds(spec)


def _list_of(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *arrays]).astype(np.int32))


def _encode_slice(spec: str, docs: pa.RecordBatch) -> pa.RecordBatch:
    ids = merge_rounds(spec).encode(docs.column("text").to_pylist())
    return pa.RecordBatch.from_arrays([docs.column("doc_id"), _list_of(ids)], ["doc_id", "ids"])


def _round_trip_slice(spec: str, docs: pa.RecordBatch) -> pa.RecordBatch:
    rounds = merge_rounds(spec)
    ids = rounds.encode(docs.column("text").to_pylist())
    decoded = pa.array([rounds.decode(x) for x in ids], pa.string())
    return pa.RecordBatch.from_arrays([docs.column("doc_id"), _list_of(ids), decoded], ["doc_id", "ids", "decoded"])


def _decode_slice(spec: str, coded: pa.RecordBatch) -> pa.RecordBatch:
    rounds = merge_rounds(spec)
    texts = [None if x is None else rounds.decode(np.array(x, np.int64)) for x in coded.column("ids").to_pylist()]
    return pa.RecordBatch.from_arrays([coded.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "decoded"])


def encode(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids``: the token ids of every text (``array<int>``).

    ``spec`` is the text of the tokenizer's JSON file. A missing or empty text has no ids;
    repeated rows are encoded like any other. Nothing is shuffled.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs, partial(_encode_slice, spec), f"doc_id {id_type}, ids array<int>", id_col, text_col)


def round_trip(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded``: the ids of every text and the text decoded from them."""
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, ids array<int>, decoded string"
    return map_texts(docs, partial(_round_trip_slice, spec), schema, id_col, text_col)


def decode(coded: DataFrame, spec: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id, decoded``: the text of every row's ids; null where they are missing."""
    named = coded.selectExpr(f"`{id_col}` AS doc_id", f"`{ids_col}` AS ids")
    schema = f"doc_id {coded.schema[id_col].dataType.simpleString()}, decoded string"
    return named.mapInArrow(lambda batches: (_decode_slice(spec, b) for b in batches), schema)
