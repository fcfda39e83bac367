"""Toxicity scores from a subsequence string kernel.

Two words are alike when they share many triples of characters in order, also
with other characters in between, so "i.d.i.o.t" stays close to "idiot".  A
support vector machine over Nyström features of that kernel learns which words
mark toxic texts.  Because the kernel is a sum over triples, the trained machine
folds into one weight per triple, and scoring a text is a table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dropwatch.llm.text_scan import TextSlice, text_slices
from dropwatch.operators.sizing import cut_lineage, small_side

TRAINING_TEXTS = 20_000   # labelled texts that training reads, about
LANDMARKS = 256
EXAMPLE_WORDS = 4_000     # training words of each kind
SLICE_BYTES = 1 << 19     # of texts measured at a time; their triples take far more memory
_DECAY = 0.6              # weight of a triple for every character in between
_NO_WORDS = -2.0          # margin of a text without words
# Second and third character of a triple, counted from the first, up to three
# characters in between.
_TRIPLES = [(j, k, _DECAY ** (k - 2)) for k in range(2, 6) for j in range(1, k)]
_CLASS = np.array([b - 96 if 97 <= b <= 122 else 0 if b in (32, *range(9, 14)) else 27 + b % 37 for b in range(256)],
                  dtype=np.int32)


class _Words:
    """The words of a slice, each with a space before and after, as 64 classes."""

    def __init__(self, texts: TextSlice):
        texts = texts.lowered()
        starts, ends = texts.words
        self.doc = np.repeat(np.arange(len(texts)), np.diff(texts.first_word))
        data = np.append(np.insert(texts.data, texts.offsets[:-1], 32), 32)
        self.first, self.end = starts + self.doc, ends + self.doc + 1
        self.classes = _CLASS[data]
        limit = np.zeros(len(data), dtype=np.int64)
        limit[self.first] = self.end
        self.limit = np.maximum.accumulate(limit)
        length = self.end - self.first + 1
        self.norm = np.sqrt(sum(w * w * np.maximum(length - k, 0) for _, k, w in _TRIPLES)).clip(1e-9)

    def triples(self) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each spacing: the triple at every place, whether it lies within
        one word, and its weight."""
        c, n = self.classes, len(self.classes)
        for j, k, weight in _TRIPLES:
            if n > k:
                yield (c[:n - k] << 12 | c[j:n - k + j] << 6 | c[k:], self.limit[:n - k] >= np.arange(k, n), weight)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Sum of the triple weights of each word, by its norm."""
        sums = np.zeros(len(self.classes) + 1)
        for codes, inside, weight in self.triples():
            sums[1:len(codes) + 1] += np.where(inside, weights[codes] * weight, 0)
        np.cumsum(sums, out=sums)
        return (sums[self.end] - sums[self.first]) / self.norm


def triple_codes(words: list[str]) -> np.ndarray:
    """The triples that occur in any of the words."""
    return np.unique(np.concatenate([codes[inside] for texts in text_slices(pa.array(words))
                                     for codes, inside, _ in _Words(texts).triples()]))


def kernel_features(words: list[str], triples: np.ndarray) -> np.ndarray:
    """Normalised weight of each of the given triples in each word."""
    column = np.full(1 << 18, -1)
    column[triples] = np.arange(len(triples))
    out = np.zeros((len(words), len(triples)), dtype=np.float32)
    for texts in text_slices(pa.array(words)):
        own = _Words(texts)
        row = np.searchsorted(own.first, np.arange(len(own.classes)), side="right") - 1
        part = out[texts.row:texts.row + len(texts)]
        for codes, inside, weight in own.triples():
            at = np.flatnonzero(inside & (column[codes] >= 0))
            places = row[at] * len(triples) + column[codes[at]]
            part += weight * np.bincount(places, minlength=part.size).reshape(part.shape)
        part /= own.norm[:, None]
    return out


@dataclass
class ToxicityModel:
    """One weight per triple, and the step from word margins to a probability."""

    weights: np.ndarray
    bias: float
    text_weights: np.ndarray
    text_bias: float

    def text_features(self, texts: TextSlice) -> np.ndarray:
        """Largest and second largest word margin, and the log of the number of
        words, of each text."""
        words = _Words(texts)
        margins = words.margins(self.weights) + self.bias
        order = np.lexsort((-margins, words.doc))
        first = np.searchsorted(words.doc, np.arange(len(texts)))
        counts = np.diff(texts.first_word)
        padded = np.append(margins[order], [_NO_WORDS, _NO_WORDS])
        top = np.where(counts > 0, padded[first], _NO_WORDS)
        second = np.where(counts > 1, padded[np.minimum(first + 1, len(padded) - 1)], _NO_WORDS)
        return np.column_stack((top, second, np.log1p(counts)))

    def scores(self, texts: TextSlice) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.text_features(texts) @ self.text_weights + self.text_bias)))


def training_texts(docs: DataFrame, labels: DataFrame, column: str = "toxic") -> DataFrame:
    """`text` and `toxic` of about `TRAINING_TEXTS` labelled documents.  They are
    drawn by a hash of their id from `labels` (`doc_id` and the label column) alone,
    so that only their texts are ever moved.  Rows without text or label are left
    out."""
    labelled = labels.select("doc_id", F.col(column).alias("toxic")).where("doc_id is not null and toxic is not null")
    share = TRAINING_TEXTS / max(1, labelled.count())
    drawn = labelled.where((F.xxhash64("doc_id") / 2.0 ** 64 + 0.5) < share)
    return docs.select("doc_id", "text").where("text is not null").join(small_side(drawn), "doc_id").select("text", "toxic")


def _telling_words(texts: DataFrame) -> pd.DataFrame:
    """Words with the share of toxic texts among their occurrences.  In toxic texts
    a word counts once after each other word, so copied texts have no extra say."""
    words = F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: (w != "") & (F.length(w) <= 40))
    pairs = F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before")))
    bad = (texts.where("toxic = 1").select(pairs.alias("p")).select("p.*").where("word is not null").distinct()
           .groupBy("word").agg(F.count(F.lit(1)).alias("bad")))
    plain = texts.where("toxic <> 1").select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("plain"))
    seen = cut_lineage(bad.join(plain, "word", "full").na.fill(0))
    marks = seen.where("bad >= 3 and bad >= 4 * plain").orderBy(F.desc("bad"), "word").limit(EXAMPLE_WORDS)
    others = seen.where("bad < plain")
    usual = others.orderBy(F.desc("plain"), "word").limit(EXAMPLE_WORDS // 2)
    rare = others.orderBy(F.xxhash64("word")).limit(EXAMPLE_WORDS // 2)
    return marks.withColumn("label", F.lit(1)).union(usual.union(rare).distinct().withColumn("label", F.lit(0))).toPandas()


def fit_margin(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss,
    for labels 0 and 1, by Newton steps on the rows inside the margin."""
    x, sign = np.column_stack((x, np.ones(len(x)))), np.where(y > 0, 1.0, -1.0)
    ridge = np.diag([*np.full(x.shape[1] - 1, penalty * len(x)), 1e-9])
    w, inside = np.zeros(x.shape[1]), np.ones(len(x), dtype=bool)
    for _ in range(100):
        w = np.linalg.solve(x[inside].T @ x[inside] + ridge, x[inside].T @ sign[inside])
        before, inside = inside, sign * (x @ w) < 1
        if (before == inside).all():
            break
    return w[:-1], float(w[-1])


def fit_chance(x: np.ndarray, y: np.ndarray, penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression for labels 0 and 1."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.diag([*np.full(x.shape[1] - 1, penalty * len(x)), 1e-9])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (p - y) + ridge @ w)
        w -= step * min(1, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return w[:-1], float(w[-1])


def train_toxicity(texts: DataFrame) -> ToxicityModel:
    """Fit a model on `text` and `toxic` (0 or 1) of `training_texts`.  Where no word
    tells the labels apart, every text gets the share of toxic ones.

    Only example words and three numbers of each text reach Spark's driver; both
    machines are small enough to be solved there."""
    rows = cut_lineage(texts)
    words = _telling_words(rows)
    if words.label.nunique() < 2:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        odds = np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        return ToxicityModel(np.zeros(1 << 18, np.float32), 0.0, np.zeros(3), float(odds))
    per_label = words.groupby("label").cumcount()
    chosen = list(words.word[per_label < LANDMARKS // 2])
    triples = triple_codes(chosen)
    landmarks = kernel_features(chosen, triples)
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    kept = values > 1e-4 * values[-1]
    basis = (vectors[:, kept] / np.sqrt(values[kept])).T @ landmarks
    x = np.concatenate([kernel_features(list(words.word[a:a + 500]), triples) @ basis.T for a in range(0, len(words), 500)])
    machine, bias = fit_margin(x.astype(float), words.label.to_numpy(), 1e-5)
    weights = np.zeros(1 << 18, dtype=np.float32)
    weights[triples] = machine @ basis
    model = ToxicityModel(weights, bias, np.zeros(3), 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*(pa.array(part) for part in model.text_features(texts).T),
                                                  batch.column(1).slice(texts.row, len(texts)).cast(pa.float64())],
                                                 names=["top", "second", "words", "label"])

    measured = rows.mapInArrow(measure, "top double, second double, words double, label double").toPandas().to_numpy()
    model.text_weights, model.text_bias = fit_chance(measured[:, :3], measured[:, 3], 1e-6)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1, higher is more likely toxic) to every row of `docs`.
    Null and empty texts get the score of a text without words.  Other columns
    pass through; an older `score` column is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(batch.schema.get_field_index("text")), SLICE_BYTES):
                rows = batch.slice(texts.row, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shared.value.scores(texts))],
                                                 names=[*rows.schema.names, "score"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("score", DoubleType())]))
