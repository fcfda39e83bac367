"""Passages that occur more than once in a corpus, by content-defined chunks.

A gear hash rolls over the bytes of a text; where it has a given pattern at
the end of a word, the text may be cut.  Every cut starts a chunk that ends at
the first cut at least `min_words` later.  Cuts depend on the last 32 bytes
only, so words inserted before a passage do not change the chunks inside it,
and equal chunks are found by their digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.llm.text_scan import TextSlice, mix, text_slices

CUT_PATTERN = 4   # one word end in so many is a cut
MIN_WORDS = 16
_GEAR = (mix(np.arange(256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte: twice the hash before, plus the byte's
    own number, in 32 bits.  Doubling the window sums it for all places."""
    h = _GEAR[data]
    for window in (1, 2, 4, 8, 16):
        if len(h) > window:
            h[window:] = h[window:] + (h[:-window] << np.uint32(window))
    return h


def chunk_spans(texts: TextSlice, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and end word (counted over the slice) of every
    chunk.  A text's own start is a cut too."""
    ends = texts.words[1]
    h = np.concatenate([gear_hashes(texts.data[a:b]) for a, b in zip(texts.offsets[:-1], texts.offsets[1:])])
    pattern = (h[ends - 1] >> np.uint32(8)) % np.uint32(CUT_PATTERN) == 0
    cuts = np.union1d(np.flatnonzero(pattern) + 1, texts.first_word)
    nth = np.searchsorted(cuts, cuts + min_words)
    starts, stops = cuts[nth < len(cuts)], cuts[nth[nth < len(cuts)]]
    doc = np.searchsorted(texts.first_word, starts, side="right") - 1
    whole = (doc < len(texts)) & (stops <= texts.first_word[np.minimum(doc + 1, len(texts))])
    return doc[whole], starts[whole], stops[whole]


def _chunks(docs: DataFrame, min_words: int) -> DataFrame:
    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                doc, first, end = chunk_spans(texts, min_words)
                digest = texts.hashes(texts.words[0][first], texts.words[1][end - 1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + texts.row)),
                     pa.array((first - texts.first_word[doc]).astype(np.int32)),
                     pa.array((end - texts.first_word[doc]).astype(np.int32)), pa.array(digest.view(np.int64))],
                    names=["doc_id", "first_word", "end_word", "digest"])

    return docs.select("doc_id", "text").mapInArrow(chunk, "doc_id long, first_word int, end_word int, digest long")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of `docs` (`doc_id`, `text`) that stand word for word
    elsewhere too, in an earlier document or further up in the same one.

    One row per stretch: `doc_id`, `first_word` and `end_word` (from 0, the end
    excluded), and `first_doc_ids`, the documents that have its chunks first.
    Deleting all these stretches leaves one copy of everything.  Repeats of 50
    words or more are found but for rare ones with hardly any cut; repeats
    shorter than `min_words` never are.  Null and empty texts have no
    stretches; rows with a null id are left out, and so are copies of a row."""
    chunks = _chunks(docs.where("doc_id is not null"), min_words)
    place = F.struct("doc_id", "first_word")
    kept = (chunks.groupBy("digest").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
            .where("kept <> last").drop("last"))
    copies = chunks.join(kept, "digest").where(place != F.col("kept"))
    by_place = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reach = F.max("end_word").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.withColumn("opens", F.coalesce((F.col("first_word") > reach).cast("int"), F.lit(1)))
            .withColumn("stretch", F.sum("opens").over(by_place))
            .groupBy("doc_id", "stretch")
            .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                 F.array_sort(F.collect_set("kept.doc_id")).alias("first_doc_ids"))
            .drop("stretch"))
