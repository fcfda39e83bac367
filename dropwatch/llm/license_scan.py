"""Licence texts in documents, by patience alignment with known wordings."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from dropwatch.llm.license_texts import LICENSES

_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def license_words(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return _WORD.findall(text.lower())


def align(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Matching places of two word sequences, in order.  Equal ends match
    directly; then words that occur once in both are anchors, the longest run
    of them in rising order is kept, and the gaps between are aligned alike."""
    matches: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        once_here, once_there = Counter(text[a:b]), Counter(template[c:d])
        at = {w: i for i, w in enumerate(text[a:b], a) if once_here[w] == 1}
        anchors = [(at[w], j) for j, w in enumerate(template[c:d], c) if once_there[w] == 1 and w in at]
        kept = _longest_rising(anchors)
        matches.extend(kept)
        if kept:
            edges = [(a - 1, c - 1), *kept, (b, d)]
            gaps.extend((i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m)
    return sorted(matches)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Patience sorting: piles by first place, with links to the pile before."""
    tops: list[int] = []
    last: list[int] = []
    back = [-1] * len(pairs)
    for k, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        back[k] = last[pile - 1] if pile else -1
        tops[pile:pile + 1], last[pile:pile + 1] = [i], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def anchor_words(template: Counter[str], text: Counter[str], coverage: float) -> set[str]:
    """Words of a template of which every covered place in the text has one:
    the rarest in the text that make up more of the template than may be
    missing.  Empty if the text lacks that much of it altogether."""
    spare = template.total() * (1 - coverage) + 1e-9
    for word in sorted(template, key=len, reverse=True):  # long words are the likeliest to be missing
        if word not in text:
            spare -= template[word]
            if spare < 0:
                return set()
    anchors = set()
    for word in sorted(template.keys() & text.keys(), key=lambda w: (text[w] / template[w], w)):
        anchors.add(word)
        spare -= template[word]
        if spare < 0:
            break
    return anchors


def find_licenses(text: str, templates: dict[str, list[str]], coverage: float) -> list[tuple[str, float, int, int]]:
    """(licence, share of its words found, first and end word) of every
    licence whose wording is covered, its best place only.  Where wordings
    share most of their words, a place counts for the one that explains most."""
    words = license_words(text)
    here = Counter(words)
    places = []
    for name, template in templates.items():
        anchors = anchor_words(Counter(template), here, coverage)
        reach = -1
        for i in [i for i, w in enumerate(words) if w in anchors] if anchors else []:
            if i < reach:
                continue  # inside the stretch that the last anchor covered
            low, reach = max(0, i - len(template)), i + len(template)
            matched = align(words[low:reach + len(template)], template)
            if len(matched) >= coverage * len(template):
                places.append((len(matched), len(matched) / len(template), name, [low + k for k, _ in matched]))
    taken: set[int] = set()
    found: dict[str, tuple[str, float, int, int]] = {}
    for n, share, name, at in sorted(places, key=lambda p: (-p[0], -p[1], p[2], p[3][0])):
        if 2 * len(taken.intersection(at)) > n:
            continue
        taken.update(at)
        if name not in found or share > found[name][1]:
            found[name] = name, share, at[0], at[-1] + 1
    return list(found.values())


def scan_licenses(docs: DataFrame, licenses: dict[str, str] | None = None, coverage: float = 0.8) -> DataFrame:
    """Licences in `docs` (`doc_id`, `text`): `doc_id`, `license`, `coverage`
    (0 to 1), `first_word` and `end_word`, one row per document and licence.
    Whole texts are searched.  Null and empty texts have no rows; a null id is
    kept, and repeated rows give repeated findings."""
    templates = {name: license_words(text) for name, text in (licenses or LICENSES).items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i.as_py(), *hit) for i, t in zip(*batch.columns)
                    for hit in find_licenses(t.as_py(), templates, coverage)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.float64(), pa.int32(),
                                                                 pa.int32()))],
                    names=["doc_id", "license", "coverage", "first_word", "end_word"])

    return (docs.select("doc_id", "text").where("text is not null")
            .mapInArrow(scan, "doc_id long, license string, coverage double, first_word int, end_word int"))
