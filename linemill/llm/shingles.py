"""Word shingles of many texts at once, as 64-bit hashes, and their minima."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of each number spread over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def factors(count: int) -> np.ndarray:
    """``count`` fixed random odd numbers."""
    return mixed(np.arange(1, count + 1, dtype=np.uint64) * MIX) | np.uint64(1)


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, the words' starts and ends in them, and the number of words of each text."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    edge = np.flatnonzero(np.diff(IS_SPACE[data]))
    starts, ends = edge[::2] + 1, edge[1::2] + 1
    text_ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return data, starts, ends, np.diff(np.searchsorted(starts, text_ends, "right"), prepend=0)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word (bytes between white space), and the number of words of each text."""
    data, starts, ends, counts = word_spans(texts)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    lengths = ends - starts
    data = data[starts[0] :]
    starts = starts - starts[0]
    within = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    longest = 1 << int(within.max()).bit_length()
    values = np.where(IS_SPACE[data], np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * factors(longest)[within])
    return mixed(np.add.reduceat(values, starts) + lengths.astype(np.uint64)), counts


def flat_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's runs of ``words`` words, letters A-Z in lower case, and their number.

    The hashes of all texts stand in one array, sorted within each text. A text with fewer
    words has its whole sequence as one shingle; one without words has none.
    """
    return sets_of_words(*word_hashes([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]), words)


def sets_of_words(hashes: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """``flat_sets`` of texts that are given by the hashes of their words."""
    ends, owner = np.cumsum(counts), np.repeat(np.arange(len(counts)), counts)
    rolled = hashes * MIX
    for step in range(1, words):
        following = np.zeros_like(hashes)
        following[: max(0, len(hashes) - step)] = hashes[step:]
        rolled = mixed(rolled + following) * MIX
    whole = np.arange(words, len(hashes) + words) <= ends[owner]
    for i in np.flatnonzero((counts > 0) & (counts < words)).tolist():
        value, start = np.full(1, counts[i], np.uint64), ends[i] - counts[i]
        for at in range(start, ends[i]):
            value = mixed(value * MIX + hashes[at])
        rolled[start], whole[start] = value[0], True
    values, owner = rolled[whole], owner[whole]
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.bincount(owner[new], minlength=len(counts))


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """The sets of ``flat_sets``, one array for each text."""
    values, sizes = flat_sets(texts, words)
    return np.split(values, np.cumsum(sizes))[: len(texts)]


def minima(values: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """For each set that begins at ``starts``, its smallest value under each of ``count`` universal hash functions."""
    scale, shift = factors(2 * count)[:count], factors(2 * count)[count:]
    out = np.empty((len(starts), count), np.uint32)
    for k in range(count if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(((values * scale[k] + shift[k]) >> np.uint64(32)).astype(np.uint32), starts)
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` minima; equal keys mark candidates."""
    bands = signatures.shape[1] // rows
    grouped = signatures[:, : bands * rows].reshape(len(signatures), bands, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64) + np.uint64(1), grouped.shape[:2])
    for row in range(rows):
        keys = mixed(keys * MIX + grouped[:, :, row])
    return keys
