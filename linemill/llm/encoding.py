"""Token ids of whole texts, with the words already seen remembered.

``ranked_encoder`` serves byte-level vocabularies, ``WordEncoder`` those whose words end in a
suffix such as ``</w>``. Both read the JSON file of the tokenizers library and return the ids
that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# Parts of texts remembered by each Python worker (about 200 MB); the memory is emptied when full.
MAX_PARTS = 800_000
# Longer parts are encoded again each time, so that the memory stays bounded.
MAX_PART_CHARS = 40
# New words handed to the library at a time.
GROUP = 512

# What tokenizers take as white space. str.split() also splits at the four separators below.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")

# How byte-level vocabularies of this family cut a text before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


@lru_cache(maxsize=2)
def ranked_encoder(spec: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE file; ``encode(text, allowed_special="all")`` gives the ids.

    In such a vocabulary a token's id is also its merge rank, so tiktoken, which merges by
    rank, finds the same ids several times faster.
    """
    parsed = json.loads(spec)
    byte_of = {letter: b for b, letter in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    vocab = {t: i for t, i in parsed["model"]["vocab"].items() if t not in special}
    ranks = {bytes([byte_of[c] for c in token]): i for token, i in vocab.items()}
    return tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)


class WordEncoder:
    """Encodes texts for a BPE whose normalizer drops white space and lowers case.

    A text is cut at white space, which the vocabulary never joins, and the ids of each part
    are remembered; ``encode_words`` sees only the distinct words of parts not seen before.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.vocab: dict[str, int] = parsed["model"]["vocab"]
        self.suffix: str = parsed["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # parts hold no white space, so the pattern's \s may go; the regex module reads it more widely
        self.word = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", ""))
        self.dtype = np.dtype("<u2" if max(self.vocab.values()) + len(self.special) < 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.prepare(parsed)

    def prepare(self, parsed: dict) -> None:
        """The library's own model, without the normalizer and the word pattern applied here."""
        plain = parsed | {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}}
        self.model = Tokenizer.from_str(json.dumps(plain))
        self.letters = dict(enumerate(byte_letters()))
        self.ends_word = np.zeros(1 << 8 * self.dtype.itemsize if self.dtype.itemsize == 2 else max(self.vocab.values()) + 1, bool)
        self.ends_word[[i for t, i in self.vocab.items() if t.endswith(self.suffix)]] = True

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as bytes of ``dtype``."""
        out = []
        for start in range(0, len(words), GROUP):
            group = [w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.letters) for w in words[start : start + GROUP]]
            coded = self.model.encode_batch_fast([" ".join(group)], add_special_tokens=False)[0]
            out += cut_ids(np.array(coded.ids, self.dtype), self.ends_word)
        return out

    def words(self, part: str) -> list[str | int]:
        """The words of a part without white space; special tokens as their ids."""
        out: list[str | int] = []
        for text in self.special_split.split(part) if "<" in part else [part]:
            if text in self.special:
                out.append(self.special[text])
            elif text:
                # letter by letter, as a final sigma otherwise gets a form of its own
                low = text.lower() if text.isascii() else "".join([c.lower() for c in unicodedata.normalize("NFC", text)])
                out += [low] if low.isalpha() else self.word.findall(low)
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, as ``dtype``; none for a missing text."""
        if len(self.known) > MAX_PARTS:
            self.known.clear()
        get = self.known.get
        parts = [parts_of(t) if t else [] for t in texts]
        coded = [list(map(get, p)) for p in parts]
        gaps = [missing_at(c) for c in coded]
        new = {p: self.words(p) for p in {ps[i] for ps, at in zip(parts, gaps, strict=True) for i in at}}
        words = list({w for ws in new.values() for w in ws if isinstance(w, str)})
        ids: dict[str | int, bytes] = dict(zip(words, self.encode_words(words), strict=True))
        ids |= {i: np.array(i, self.dtype).tobytes() for i in self.special.values()}
        fresh = {p: ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for p, ws in new.items()}
        for ps, cs, at in zip(parts, coded, gaps, strict=True):
            for i in at:
                cs[i] = fresh[ps[i]]
        self.known.update((p, x) for p, x in fresh.items() if len(p) <= MAX_PART_CHARS)
        return [np.frombuffer(b"".join(c), self.dtype) for c in coded]


def parts_of(text: str) -> list[str]:
    """The parts of ``text`` between white space."""
    if any(s in text for s in SEPARATORS):
        return [w for w in WHITE_SPACE.split(text) if w]
    return text.split()


def missing_at(values: list) -> list[int]:
    """The places of ``None`` in ``values``."""
    places, i = [], -1
    try:
        while True:
            i = values.index(None, i + 1)
            places.append(i)
    except ValueError:
        return places


def cut_ids(ids: np.ndarray, is_last: np.ndarray) -> list[bytes]:
    """``ids`` as bytes, cut behind each id for which ``is_last`` holds."""
    raw, size = ids.tobytes(), ids.itemsize
    ends = ((np.flatnonzero(is_last[ids]) + 1) * size).tolist()
    return [raw[low:high] for low, high in zip([0, *ends], ends)]


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder, with what it remembers, for all tasks of a Python worker."""
    return WordEncoder(spec)


def encode_ranked(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of ``text``; special tokens written out in it get their ids."""
    if any(s in text for s in encoder.special_tokens_set):
        return np.array(encoder.encode(text, allowed_special="all"), "<u4")
    return np.array(encoder.encode_ordinary(text), "<u4")
