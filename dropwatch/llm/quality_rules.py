"""Document quality: word and line rules, and models of words and characters.

Spark counts every word of all documents, and the character 4-grams of every
language.  Both models take the discounts of modified Kneser-Ney smoothing, and
tasks hold them as sorted arrays of hashes.  The word model grows with the corpus;
the size of the character model does not depend on it, since bytes fall into 64
classes.  A document whose perplexity
under either model is far outside its language's usual band is rejected: above
it are garbled and shouted texts, below it repetitive ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.text_scan import TextSlice, mix, text_slices
from dropwatch.operators.sizing import cut_lineage

ORDER = 4
REPEAT_WINDOW = 8
# Half-widths of the middle half of a language's documents.  Of labelled documents that
# pass the base rules, these bands keep 98.6 % of the good and 6.6 % of the poor ones.
BAND_WIDTH = 8.0
WORD_BAND = (5.5, 6.0)  # below and above the median
FREQUENT_WORDS = 1_000_000
_COUNT_AT_ONCE = 4_000_000
_BITS = 6
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _byte_classes() -> np.ndarray:
    """64 classes: each small letter, capitals in four, digits, space, line
    break, punctuation by its low bits, and bytes of longer characters."""
    out = np.zeros(256, dtype=np.int32)
    for b in range(256):
        c = chr(b)
        out[b] = (b - 97 if "a" <= c <= "z" else 26 + b % 4 if "A" <= c <= "Z" else 30 if "0" <= c <= "9"
                  else 31 if c == " " else 32 if b < 32 else 33 + b % 15 if b < 128 else 48 + b % 16)
    return out


_CLASS = _byte_classes()


def gram_codes(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Code of the 4-gram at every place of every text, and the text number.
    Texts start after three line breaks."""
    classes = _CLASS[texts.data]
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets))
    at = np.arange(len(classes)) - texts.offsets[doc]
    codes = classes.copy()
    for back in range(1, ORDER):
        earlier = np.full(len(classes), _CLASS[10], dtype=np.int32)
        earlier[back:] = np.where(at[back:] >= back, classes[:-back], _CLASS[10])
        codes |= earlier << (_BITS * back)
    return codes, doc


def count_grams(docs: DataFrame) -> DataFrame:
    """Occurrences of every 4-gram of classes per language: `lang`, `gram`, `n`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([x or "" for x in batch.column(0).to_pylist()], dtype=object)
            for texts in text_slices(batch.column(1)):
                codes, doc = gram_codes(texts)
                own = langs[texts.row:texts.row + len(texts)]
                for lang in set(own[np.unique(doc)]):  # languages with any text
                    grams, n = np.unique(codes[(own == lang)[doc]], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams,
                                                      "n": n.astype(np.int64)})

    return (docs.select("lang", "text").mapInArrow(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def word_keys(texts: TextSlice, langs: np.ndarray) -> np.ndarray:
    """Hash of every word together with the language of its text."""
    names, which = np.unique(langs.astype(str), return_inverse=True)
    salts = np.array([int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in names], dtype=np.uint64)
    return mix(texts.word_hashes ^ np.repeat(salts[which], np.diff(texts.first_word))).view(np.int64)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word per language: `word` (see `word_keys`), `n`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate([np.zeros(0, np.int64), *waiting]), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_pydict({"word": words, "n": n.astype(np.int64)})

        for batch in batches:
            langs = np.array([x or "" for x in batch.column(0).to_pylist()], dtype=object)
            for texts in text_slices(batch.column(1)):
                waiting.append(word_keys(texts, langs[texts.row:texts.row + len(texts)]))
                if sum(map(len, waiting)) >= _COUNT_AT_ONCE:
                    yield counted()
        yield counted()

    return docs.select("lang", "text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _discounts(of: np.ndarray) -> np.ndarray:
    """What smoothing takes from counts of 0, 1, 2, and 3 or more, when `of` entries
    were seen once, twice, three and four times."""
    y = of[0] / max(of[0] + 2 * of[1], 1)
    return np.array([0, *(np.clip(k - (k + 1) * y * of[k] / max(of[k - 1], 1), 0.1, k) for k in (1, 2, 3))])


def smoothed_words(words: DataFrame) -> DataFrame:
    """`words` with the log of their discounted count.  What the discounts take is
    dealt out evenly, so words that were seen once stay possible."""
    seen = words.agg(*(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)), F.count(F.lit(1)).alias("all")).first()
    taken = _discounts(np.array(seen[:4], dtype=np.float64))
    share = taken @ [0, seen.n1, seen.n2, seen["all"] - seen.n1 - seen.n2] / max(seen["all"], 1)
    discount = F.when(F.col("n") == 1, float(taken[1])).when(F.col("n") == 2, float(taken[2])).otherwise(float(taken[3]))
    return words.withColumn("log_n", F.log(F.col("n") - discount + float(share)))


def frequent_words(words: DataFrame, most: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and smoothed log counts of the most frequent words, at most
    `most`."""
    sizes = sorted(((r.n, r["count"]) for r in words.groupBy("n").count().collect()), reverse=True)
    least, room = float("inf"), most
    for n, size in sizes:
        room -= size
        if room < 0:
            break
        least = n
    table = words.where(F.col("n") >= F.lit(float(least))).toArrow()
    keys, logs = (table[c].to_numpy() for c in ("word", "log_n"))
    order = np.argsort(keys)
    return keys[order], logs[order].astype(np.float32)


@dataclass
class LanguageModel:
    """Sorted hashes of the seen 4-grams with their log probabilities, and the
    log probability of every unseen 4-gram by its context and its last three."""

    hashes: np.ndarray
    seen: np.ndarray
    backoff: np.ndarray
    lower: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> LanguageModel:
        levels = [(grams.astype(np.int64), counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):  # lower orders count distinct words before, not occurrences
            levels.append(np.unique(levels[-1][0] & ((1 << _BITS * order) - 1), return_counts=True))
        lower = np.full(1, 1 / (1 << _BITS))
        for order, (codes, n) in enumerate(reversed(levels), 1):
            seen, share, rest = _smoothed(codes, n.astype(np.float64), 1 << _BITS * (order - 1))
            suffix = codes & ((1 << _BITS * (order - 1)) - 1)
            seen += rest[codes >> _BITS] * lower[suffix]
            if order == ORDER:
                hashes = mix(codes.astype(np.uint64))
                by_hash = np.argsort(hashes)
                return cls(hashes[by_hash], np.log(seen[by_hash]).astype(np.float32),
                           np.log(rest).astype(np.float32), np.log(lower).astype(np.float32))
            everything = np.arange(1 << _BITS * order)
            lower = rest[everything >> _BITS] * lower[everything & ((1 << _BITS * (order - 1)) - 1)]
            lower[codes] = seen
        raise AssertionError("the highest order returns")

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        hashes = mix(codes.astype(np.uint64))
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        unseen = self.backoff[codes >> _BITS] + self.lower[codes & ((1 << _BITS * (ORDER - 1)) - 1)]
        return np.where(self.hashes[at] == hashes, self.seen[at], unseen)


def _smoothed(codes: np.ndarray, counts: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Discounted probabilities of the seen n-grams, and what each context has
    left for the lower order.  An unseen context leaves everything."""
    of = np.array([np.count_nonzero(counts == k) for k in range(1, 5)], dtype=np.float64)
    taken = _discounts(of)[np.minimum(counts, 3).astype(np.int64)]
    context = codes >> _BITS
    total = np.bincount(context, counts, contexts)
    rest = np.where(total > 0, np.bincount(context, taken, contexts) / np.maximum(total, 1), 1.0)
    return (counts - taken) / total[context], total, rest


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets])


def text_rules(texts: TextSlice) -> dict[str, np.ndarray]:
    """The word and line counts of each text."""
    starts, _ = texts.words
    inside = np.zeros(len(texts.data) + 1, dtype=np.int64)
    inside[starts] += 1
    np.subtract.at(inside, texts.words[1], 1)
    in_word = np.cumsum(inside)[:-1] > 0

    lines = np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.offsets[:-1])
    lines = lines[lines < len(texts.data)]
    ends = np.concatenate((lines[1:], [len(texts.data)]))[:len(lines)]
    ends = np.where(texts.data[ends - 1] == 10, ends - 1, ends) if len(lines) else ends
    worded = np.searchsorted(starts, ends) > np.searchsorted(starts, lines)
    lines, ends = lines[worded], ends[worded]
    owner = np.searchsorted(texts.offsets, lines, side="right") - 1
    again = _repeats(texts.hashes(lines, ends), owner)[1]

    hashes, doc, first = texts.windows(REPEAT_WINDOW)
    twice = first[_repeats(hashes, doc)[0]]
    cover = np.zeros(len(starts) + REPEAT_WINDOW + 1, dtype=np.int64)
    np.add.at(cover, twice, 1)
    np.subtract.at(cover, twice + REPEAT_WINDOW, 1)
    return {
        "n_words": np.diff(texts.first_word),
        "word_chars": _per_text(in_word & (texts.data & 0xC0 != 0x80), texts.offsets),
        "n_symbols": _per_text(_SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(owner[again], minlength=len(texts)),
        "n_repeat_words": _per_text(np.cumsum(cover)[:len(starts)] > 0, texts.first_word),
    }


def _repeats(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose hash occurs twice or more in their text, and those of them
    that are not the first."""
    order = np.lexsort((np.arange(len(doc)), hashes, doc))
    same = (hashes[order][1:] == hashes[order][:-1]) & (doc[order][1:] == doc[order][:-1])
    later = np.concatenate(([False], same))[:len(order)]
    any_of = later | np.concatenate((same, [False]))[:len(order)]
    return order[any_of], order[later]


def quality_report(docs: DataFrame, band_width: float = BAND_WIDTH, word_band: tuple[float, float] = WORD_BAND,
                   frequent: int = FREQUENT_WORDS) -> DataFrame:
    """For every row of `docs` (`doc_id`, `text`, `lang`): the counts of
    `text_rules` (long), `base_failed`, `kept`, `log_perplexity` (of the
    character model, per byte) and `word_log_perplexity` (per word).

    A text fails the base rules with fewer than 20 words, or with more than 30
    percent of its words in repeated 8-word windows; null and empty texts fail.
    Rows without a language form one of their own.  The band of a language is
    its median plus and minus `band_width` times half its interquartile range,
    over all documents that pass the base rules; `word_band` has the widths
    below and above the median for words.

    Tasks hold the counts of the `frequent` most frequent words; those of all
    others are joined, so the result does not depend on that number."""
    spark = docs.sparkSession
    grams = count_grams(docs).toPandas()
    models = spark.sparkContext.broadcast(
        {lang: LanguageModel.from_counts(own.gram.to_numpy(), own.n.to_numpy()) for lang, own in grams.groupby("lang")})
    words = smoothed_words(cut_lineage(count_words(docs)))
    known = spark.sparkContext.broadcast(frequent_words(words, frequent))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, log_counts = known.value
        for batch in batches:
            langs = np.array([x or "" for x in batch.column(1).to_pylist()], dtype=object)
            for texts in text_slices(batch.column(2)):
                own = langs[texts.row:texts.row + len(texts)]
                codes, doc = gram_codes(texts)
                logs = np.zeros(len(codes))
                for lang in set(own[np.unique(doc)]):
                    at = (own == lang)[doc]
                    logs[at] = models.value[lang].log_probabilities(codes[at])
                mean = -_per_text(logs, texts.offsets) / np.maximum(np.diff(texts.offsets), 1)
                rules = text_rules(texts)
                of_text = word_keys(texts, own)
                place = np.searchsorted(keys, of_text)
                held = np.zeros(len(of_text), dtype=bool)
                inside = place < len(keys)
                held[inside] = keys[place[inside]] == of_text[inside]
                log_n = np.zeros(len(of_text))
                log_n[held] = log_counts[place[held]]
                rare = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(~held)))[texts.first_word].astype(np.int32)),
                    pa.array(of_text[~held]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), pa.array(own, pa.string()),
                     *(pa.array(rules[n].astype(np.int64)) for n in names), pa.array(mean),
                     pa.array(_per_text(log_n, texts.first_word)), rare],
                    names=["doc_id", "lang", *names, "log_perplexity", "log_counts", "rare"])

    kinds = ", ".join(f"{n} long" for n in names)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = cut_lineage(docs.select("doc_id", "lang", "text")
                         .mapInArrow(score, f"doc_id long, lang string, {kinds}, log_perplexity double, "
                                            "log_counts double, rare array<long>")
                         .withColumn("base_failed", failed).withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word")
            .groupBy("row").agg(F.sum("log_n").alias("rare_log_counts")))
    totals = scored.groupBy("lang").agg(F.log(F.sum("n_words")).alias("log_total"))
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    per_word = F.col("log_total") - log_counts / F.col("n_words")
    scored = cut_lineage(scored.drop("rare").join(rare, "row", "left").join(F.broadcast(totals), "lang")
                         .withColumn("word_log_perplexity", F.when(F.col("n_words") > 0, per_word).otherwise(0.0)))
    quarters = lambda c: F.percentile_approx(c, [0.25, 0.5, 0.75], 10_000)
    bands = scored.where("not base_failed").groupBy("lang").agg(quarters("log_perplexity").alias("q"),
                                                                quarters("word_log_perplexity").alias("w"))
    reach = lambda q, width: width * (F.col(q)[2] - F.col(q)[0]) / 2 + 1e-9
    above = F.col("word_log_perplexity") - F.col("w")[1]
    usual = ((F.abs(F.col("log_perplexity") - F.col("q")[1]) <= reach("q", band_width))
             & above.between(-reach("w", word_band[0]), reach("w", word_band[1])))
    return (scored.join(F.broadcast(bands), "lang", "left")
            .select("doc_id", *names, "base_failed",
                    (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"),
                    "log_perplexity", "lang", "word_log_perplexity"))
