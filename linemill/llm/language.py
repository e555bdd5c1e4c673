"""The language of texts, by sparse multinomial logistic regression on character n-grams.

A text is seen as TF-IDF weights of its runs of one to three characters, hashed into a fixed
number of features. Document frequencies count every labelled text. The weights are learned on
a bounded sample by the follow-the-regularised-leader method with an elastic-net penalty, which
leaves most of them zero. A temperature, fitted on a part of the sample kept aside, then turns
the scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import text_slices
from linemill.llm.shingles import factors, mixed

# Features that n-grams are hashed into, and the longest n-gram.
FEATURE_BITS, LONGEST = 15, 3
# Labelled texts of each language to learn from, about; all of them where there are fewer.
SAMPLE_PER_LANGUAGE = 1000
# Passes over the sample.
PASSES = 3
# Learning rate and its offset, then the penalties on absolute and on squared weights.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.02, 0.001
# What texts without a letter get.
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of a text and how often each occurs; none if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters()[codes]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # whatever lies between two words counts as one blank
    padded = np.concatenate([[0], np.where(is_letter, codes, 0), [0]]).astype(np.uint64)
    padded = padded[np.append(True, (padded[1:] != 0) | (padded[:-1] != 0))]
    scale, total, hashed = factors(LONGEST), np.zeros(len(padded), np.uint64), []
    for n in range(LONGEST):
        total = total[: len(padded) - n] + (padded[n:] + np.uint64(1)) * scale[n]
        hashed.append(mixed(total) >> np.uint64(64 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(hashed).astype(np.int64), minlength=1 << FEATURE_BITS)
    features = np.flatnonzero(counts)
    return features, counts[features]


def _weighted(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[features]
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the inverse document frequency and weights of every feature, and a temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        features, counts = ngram_counts(text)
        if not len(features) or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(_weighted(features, counts, self.idf) @ self.weights[features] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], languages: int, passes: int = PASSES) -> np.ndarray:
    """Weights of every feature and language, from ``features, values, language`` of each example.

    Each coordinate keeps the sum of its gradients, shifted so that the next weight minimises
    everything seen so far plus the penalties, and the sum of their squares, which sets its rate.
    """
    shape = (1 << FEATURE_BITS, languages)
    pull, squares = np.zeros(shape), np.zeros(shape)

    def weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > L1, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2), 0.0)

    for _ in range(passes):
        for features, values, label in examples:
            z, n = pull[features], squares[features]
            w = weight(z, n)
            miss = _softmax(values @ w)
            miss[label] -= 1
            gradient = np.outer(values, miss)
            after = n + gradient**2
            pull[features] = z + gradient - (np.sqrt(after) - np.sqrt(n)) / ALPHA * w
            squares[features] = after
    return weight(pull, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores, of a fixed grid, that makes the true languages likeliest."""
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.05, 20, 121)
    losses = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(1 << FEATURE_BITS, np.int64)
    for docs in text_slices(batches):
        for text in docs.column("text").to_pylist():
            found[ngram_counts(text)[0]] += 1
    features = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(features), pa.array(found[features])], ["feature", "n"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in text_slices(batches):
        counted = [ngram_counts(t) for t in docs.column("text").to_pylist()]
        columns = [pa.array([c[k].astype("<i4").tobytes() for c in counted], pa.binary()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([docs.column("lang"), docs.column("aside"), *columns], ["lang", "aside", "features", "counts"])


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model of the languages that ``lang_col`` names.

    Rows without text or language are left out. Document frequencies cover all other rows; the
    weights are learned from about ``per_language`` different texts of each language, chosen by
    a hash of the text, so the sample on the driver does not grow with the table. Without any labelled
    row the model knows no language.
    """
    named = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    # copies count in the frequencies, but the sample is a share of the different texts
    different = named.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count(F.lit(1)).alias("copies"))
    sizes = {r.lang: r for r in different.groupBy("lang").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("texts")).collect()}
    languages = sorted(sizes)
    idf = np.ones(1 << FEATURE_BITS)
    if not languages:
        return LanguageModel([], idf, np.zeros((1 << FEATURE_BITS, 0)), 1.0)
    seen = named.select("text").mapInArrow(_frequencies, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    idf += np.log(1 + sum(r.rows for r in sizes.values()))
    idf[seen["feature"]] -= np.log(1 + seen["n"].to_numpy(np.float64))

    shares = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(1_000_000 * min(1, per_language / sizes[lang].texts)) + 1)])
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = named.filter(place < shares[F.col("lang")]).withColumn("aside", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0)
    # copies of one text would teach nothing new and could be very many
    found = sample.dropDuplicates(["lang", "text"]).mapInArrow(_examples, "lang string, aside boolean, features binary, counts binary").toPandas()
    found = found[found["features"].str.len() > 0].sample(frac=1, random_state=0)
    parts: tuple[list, list] = ([], [])
    for row in found.itertuples():
        features = np.frombuffer(row.features, "<i4")
        example = (features, _weighted(features, np.frombuffer(row.counts, "<i4"), idf), languages.index(row.lang))
        parts[bool(row.aside)].append(example)
    learned, aside = parts
    weights = follow_leader(learned, len(languages))
    scores = np.array([values @ weights[features] for features, values, _ in aside])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, np.array([label for *_, label in aside])))


def _predicted(model: LanguageModel, texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])


def language(text: Column, model: LanguageModel) -> Column:
    """``lang, score`` of a text: the likeliest language and its probability.

    A missing text, or one without a letter, is ``und`` with a score of 0.
    """

    @F.pandas_udf("lang string, score double")
    def found(texts: pd.Series) -> pd.DataFrame:
        return _predicted(model, texts)

    return found(text)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang, score`` of every row; repeated rows are judged alike. Nothing is shuffled."""
    return docs.select(F.col(id_col).alias("doc_id"), language(F.col(text_col), model).alias("found")).select("doc_id", "found.*")


def keep_recognised(docs: DataFrame, model: LanguageModel, min_score: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language is found with a probability of ``min_score`` or more."""
    found = language(F.col(text_col), model)
    return docs.filter((found["lang"] != UNKNOWN) & (found["score"] >= min_score))
