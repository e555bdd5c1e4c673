"""Secrets in texts: known forms, and random strings found by their poor token efficiency.

A vocabulary of common character sequences covers words with few tokens. Keys and passwords are
random, so they need about one token for every two characters; a low number of characters per
token gives them away, whatever their form. Digests and identifiers are random too but known
by their shape, and are left alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import map_texts
from linemill.llm.encoding import ranked_encoder

# The kinds of spans, in the order used where two begin at the same place.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Unbroken strings long enough to be a key.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Parts of such strings, as in paths and assignments, that are long enough themselves.
PART = re.compile(r"[A-Za-z0-9]{20,}")
# Shapes of digests (MD5 and the SHA families in hexadecimal), UUIDs and plain numbers.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}|[0-9_=/+-]+)"
)
# Below this many characters per token a string counts as random.
MIN_CHARS_PER_TOKEN = 2.0

Span = tuple[int, int, int]


def known_forms(text: str) -> list[Span]:
    """``start, kind, end`` of assigned secrets, access keys and long hexadecimal strings, in order."""
    spans: list[Span] = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def random_strings(text: str, encoder, taken: list[Span], limit: float = MIN_CHARS_PER_TOKEN) -> list[Span]:
    """Strings of letters and digits with fewer than ``limit`` characters per token, outside ``taken`` (in order).

    Where a string as a whole has more, as a path of ordinary words with a key in it, each of its
    long parts between separators is judged by itself.
    """

    def is_random(string: str) -> bool:
        return not KNOWN.fullmatch(string) and len(string) < limit * len(encoder.encode_ordinary(string))

    found = []
    begins = [s for s, _, _ in taken]
    reached = list(accumulate([e for _, _, e in taken], max))
    for m in STRING.finditer(text):
        string = m[0]
        # the spans that begin before the string ends are apart from it if none reaches into it
        before = bisect_left(begins, m.end())
        if (before and reached[before - 1] > m.start()) or KNOWN.fullmatch(string):
            continue
        if is_random(string):
            found.append((m.start(), 3, m.end()))
        else:
            found += [(p.start(), 3, p.end()) for p in PART.finditer(text, m.start(), m.end()) if p[0] != string and is_random(p[0])]
    return found


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join([f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans])


def _scan(spec: str, limit: float, docs: pa.RecordBatch) -> pa.RecordBatch:
    encoder, rows = ranked_encoder(spec), []
    for text in docs.column("text").to_pylist():
        base = known_forms(text or "")
        spans = sorted(base + random_strings(text or "", encoder, base, limit))
        rows.append((written(base), [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    arrays = [docs.column("doc_id"), pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], kind)]
    return pa.RecordBatch.from_arrays(arrays, ["doc_id", "known", "spans"])


def scan(
    docs: DataFrame, spec: str, limit: float = MIN_CHARS_PER_TOKEN, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``known`` (spans of known forms, as text) and ``spans`` (all of them).

    A span is ``kind, start, end`` in code points, the end exclusive. ``spec`` is the text of a
    byte-level tokenizer's JSON file. A missing or empty text has no spans; repeated rows are
    scanned alike. Nothing is shuffled.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, known string, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return map_texts(docs, partial(_scan, spec, limit), schema, id_col, text_col)


def _masked(spec: str, limit: float, mark: str, text: str | None) -> str | None:
    if not text:
        return text
    base = known_forms(text)
    spans = sorted(base + random_strings(text, ranked_encoder(spec), base, limit))
    parts, done = [], 0
    for start, _, end in spans:
        if end > done:
            parts += [text[done : max(done, start)], mark if start >= done else ""]
            done = end
    return "".join([*parts, text[done:]])


def mask(docs: DataFrame, spec: str, limit: float = MIN_CHARS_PER_TOKEN, mark: str = "<secret>", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; all rows and columns stay."""

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: _masked(spec, limit, mark, t))

    return docs.withColumn(text_col, masked(F.col(text_col)))

