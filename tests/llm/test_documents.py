"""Corpus operators on small tables that the tests build."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dropwatch.llm import decontamination
from dropwatch.llm.decontamination import benchmark_matches, common_subsequence
from dropwatch.llm.license_scan import align, scan_licenses
from dropwatch.llm.license_texts import LICENSES
from dropwatch.llm.quality_rules import quality_report, text_rules
from dropwatch.llm.repeated_passages import repeated_passages
from dropwatch.llm.secret_scan import common_words, mask_secrets, scan_secrets
from dropwatch.llm.sharding import shuffled_shards, write_shards
from dropwatch.llm.text_scan import text_slices
from dropwatch.llm.toxicity import fit_chance, fit_margin, train_toxicity, training_texts, with_toxicity

ODD = [(None, "a b"), (9001, None), (9002, ""), (9003, " \n\t"), (9003, " \n\t"), (9004, "word " * 9000)]


def test_shards_are_even_shuffled_and_written(documents, prose, scratch_dir, spark):
    docs = documents([(i, prose(20)) for i in range(500)] + ODD)
    sharded = shuffled_shards(docs, 8, seed=1, bucket_bytes=8192)
    rows = sharded.collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == 506 and max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(8))
    for shard, size in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    order = [r.doc_id for r in sorted(rows, key=lambda r: (r.slot, r.shard)) if r.doc_id is not None and r.doc_id < 500]
    assert sorted(order) == list(range(500)) and sum(b == a + 1 for a, b in zip(order, order[1:])) < 10
    write_shards(sharded, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 506
    assert shuffled_shards(docs.where("false"), 8).count() == 0


def test_shard_order_does_not_depend_on_the_session(documents, prose, spark):
    docs = documents([(i, prose(30)) for i in range(400)], parts=7).withColumn("draw", F.create_map(F.lit("a"), "doc_id"))
    orders = []
    for adaptive, partitions in (("true", "8"), ("false", "8"), ("false", "3")):
        before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = shuffled_shards(docs.repartition(int(partitions)), 4, seed=9, bucket_bytes=4096).collect()
        orders.append({r.doc_id: (r.shard, r.slot, r.draw["a"]) for r in rows})
        for k, v in before.items():
            spark.conf.set(k, v)
    assert orders[0] == orders[1] == orders[2] and len(orders[0]) == 400
    assert all(i == held for i, (_, _, held) in orders[0].items())


def test_repeated_passages_survive_insertions(documents, prose):
    rng = random.Random(1)
    passages = [prose(55) for _ in range(40)]
    rows = [(2 * k + side, f"{prose(rng.randint(0, 40))} {p} {prose(rng.randint(0, 40))}")
            for k, p in enumerate(passages) for side in (0, 1)]
    clean = [(1000 + k, prose(150)) for k in range(40)]
    found = repeated_passages(documents(rows + clean + ODD[:5])).collect()
    assert len({r.doc_id for r in found}) >= 38
    assert all(r.doc_id % 2 == 1 and r.first_doc_ids == [r.doc_id - 1] for r in found)


def test_licenses(documents, prose):
    notice = "Licensed under the Apache License, Version 2.0."
    reworded = "licensed  under (the) Apache Licence Version 2.0"
    rows = [(1, f"{prose(300)} {notice} {prose(50)}"), (2, f"{prose(9)}\n{reworded}"), (3, prose(90)),
            (4, "My driving license is old."), *ODD]
    found = {(r.doc_id, r.license) for r in scan_licenses(documents(rows)).collect()}
    assert found == {(1, "Apache-2.0 notice"), (2, "Apache-2.0 notice")}
    assert align("a x b c d".split(), "a b c d".split()) == [(0, 0), (2, 1), (3, 2), (4, 3)]


def test_every_known_wording_is_found_as_itself(documents, prose):
    names = list(LICENSES)
    rows = [(i, f"{prose(40)}\n{LICENSES[n]}\n{prose(40)}") for i, n in enumerate(names)]
    rows += [(100, " ".join(f"{LICENSES[n]} {prose(300)}" for n in ("BSD-3-Clause", "BSD-2-Clause", "Rights reserved")))]
    found = sorted((r.doc_id, r.license) for r in scan_licenses(documents(rows)).collect())
    assert found == sorted([*enumerate(names), *((100, n) for n in ("BSD-3-Clause", "BSD-2-Clause", "Rights reserved"))])


def plain_rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def test_text_rules_equal_plain_counts(prose):
    rng = random.Random(4)
    texts = ["", "\n", "a", "é ñ\na\na \na", "x\n\nx", "x\n"]
    texts += ["".join(rng.choice("ab é\n\t #|") for _ in range(rng.randint(0, 200))) for _ in range(200)]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(100)]
    for texts_of in text_slices(pa.array(texts), 500):
        got = text_rules(texts_of)
        for k in range(len(texts_of)):
            assert {n: int(v[k]) for n, v in got.items()} == plain_rules(texts[texts_of.row + k])


def test_quality_rejects_what_no_language_looks_like(documents, prose):
    rows = [(i, prose(120)) for i in range(150)]
    rows += [(500 + i, " ".join(f"{w}#%7Z" for w in prose(100).upper().split())) for i in range(3)]
    kept = {r.doc_id: r.kept for r in quality_report(documents(rows + ODD)).collect()}
    assert sum(kept[i] for i in range(150)) >= 147
    assert not any(kept[i] for i in (500, 501, 502, 9001, 9002, 9003, 9004))


def smoothed_counts(counts):
    """Counts less the modified Kneser-Ney discounts, which all words share evenly."""
    n1, n2, n3, n4 = (sum(n == k for n in counts.values()) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    discount = [min(max(d, 0.1), k) for k, d in enumerate(raw, 1)]
    taken = {w: discount[min(n, 3) - 1] for w, n in counts.items()}
    share = sum(taken.values()) / len(counts)
    return {w: n - taken[w] + share for w, n in counts.items()}


def test_quality_of_languages_and_tables_without_words(documents, prose):
    docs = documents([(i, prose(60)) for i in range(40)] + [(50, ""), (51, None), (52, " ")])
    silent = docs.withColumn("lang", F.when(F.col("doc_id") >= 50, "xx").otherwise("en"))
    for table in (silent, silent.where("doc_id >= 50"), silent.where("doc_id in (50, 51)")):
        rows = quality_report(table).collect()
        assert len(rows) == table.count() and not any(r.kept for r in rows if r.doc_id >= 50)
    assert quality_report(docs.where("false")).count() == 0


def test_quality_knows_how_usual_the_words_are(documents):
    rng = random.Random(8)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(3000)]
    usual = lambda n: " ".join(words[int(3000 * rng.random() ** 3)] for _ in range(n))
    # Made-up poor texts: letters as usual, but words that nobody else uses, or a few common ones only.
    strange = lambda n: " ".join("".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(n))
    narrow = lambda n: " ".join(rng.choice(words[:6]) for _ in range(n))
    docs = documents([(i, usual(150)) for i in range(200)] + [(500 + i, strange(150)) for i in range(3)]
                     + [(600 + i, narrow(150)) for i in range(3)] + ODD).cache()
    rows = quality_report(docs).collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert len(rows) == 200 + 6 + len(ODD) and sum(kept[i] for i in range(200)) >= 196
    assert not any(kept[i] for i in (500, 501, 502, 600, 601, 602))
    counts = Counter(w for r in docs.collect() for w in (r.text or "").split())
    text = docs.where("doc_id = 7").first().text.split()
    smoothed = smoothed_counts(counts)
    expected = sum(math.log(counts.total() / smoothed[w]) for w in text) / len(text)
    for report in (rows, quality_report(docs, frequent=50).collect()):
        assert abs(next(r.word_log_perplexity for r in report if r.doc_id == 7) - expected) < 1e-4


def test_toxicity_tolerates_inserted_characters(documents, prose):
    rng = random.Random(2)
    bad = ["grumbolt", "snarfwit"]  # insults made up for the test
    def text(i):
        words = prose(40).split()
        if i % 4 == 0:
            words.insert(rng.randrange(40), rng.choice(bad))
        return " ".join(words)
    docs = documents([(i, text(i)) for i in range(600)]).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = train_toxicity(training_texts(docs, docs.where("doc_id < 480")))
    scored = {r.doc_id: r.score for r in with_toxicity(documents(
        [(i, text(i)) for i in range(480, 600)] + [(1, prose(20) + " grum.bolt " + prose(20))] + ODD), model).collect()}
    assert sum((scored[i] >= 0.5) == (i % 4 == 0) for i in range(480, 600)) >= 114
    assert scored[1] >= 0.5 and scored[9001] == scored[9002] < 0.5
    assert with_toxicity(docs, train_toxicity(training_texts(docs, docs.where("false")))).where("score < 0.5").count() == 600


def test_both_machines_of_the_toxicity_model_reach_their_optimum():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (x @ [2, -1, 0.5] + rng.normal(size=400) > 0.3).astype(float)

    def margin_loss(w):
        return (np.maximum(0, 1 - (2 * y - 1) * (x @ w[:3] + w[3])) ** 2).sum() + 400 * 1e-3 * (w[:3] ** 2).sum()

    def chance_loss(w):
        return np.logaddexp(0, -(2 * y - 1) * (x @ w[:3] + w[3])).sum() + 400 * 1e-3 / 2 * (w[:3] ** 2).sum()

    for fit, loss in ((fit_margin, margin_loss), (fit_chance, chance_loss)):
        weights, bias = fit(x, y, 1e-3)
        best = np.append(weights, bias)
        assert all(loss(best) <= loss(best + rng.normal(size=4) * 0.01) for _ in range(50))


@pytest.mark.parametrize("items_per_pass", [50_000, 7])
def test_benchmark_items_are_found_also_reworded(documents, prose, spark, monkeypatch, items_per_pass):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", items_per_pass)
    items = [prose(n) + "." for n in (18, 25, 33, 40, 50, 60) * 4]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    def reworded(t):
        return " ".join("other" if k % 9 == 4 else w for k, w in enumerate(t.split()))
    rows = [(k, f"{prose(100)} {t if k % 2 else reworded(t)} {prose(70)}") for k, t in enumerate(items)]
    rows += [(100 + k, prose(200)) for k in range(60)]
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(documents(rows + ODD), benchmark).collect()}
    assert len(found) >= 22 and all(d == i for d, i in found)
    assert benchmark_matches(documents(rows), benchmark.where("item_id > 90")).count() == 0
    assert common_subsequence(list("xaybzc"), list("abqc")) == [True, True, False, True]


def test_secrets_are_found_and_masked(documents, prose):
    rng = random.Random(6)
    token = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))  # made-up credentials
    rows = [(i, f"{prose(10)} password=a1{token(18)} {prose(10)}") for i in range(60)]
    rows += [(100 + i, f"{prose(10)} {rng.randrange(10**15, 10**16)} {prose(10)}") for i in range(60)]
    docs = documents(rows + ODD)
    found = scan_secrets(docs)
    assert {r.doc_id for r in found.collect()} == set(range(60))
    masked = mask_secrets(docs, found)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("text like '%password=[SECRET]%'").count() == 60
    assert scan_secrets(docs.where("false")).count() == 0


def test_short_passwords_are_found_where_a_name_tells(documents, prose):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghkmnp") for _ in range(5))  # made-up passwords
    secrets = {i: f"{word().title()}{rng.randrange(10, 99)}x" for i in range(60)}
    forms = ("password={}", "password: {}", '"db_password":"{}",', "PWD='{}'")
    rows = [(i, f"{prose(10)} {forms[i % 4].format(v)} {prose(10)}") for i, v in secrets.items()]
    rows += [(100 + i, f"{prose(10)} see: {word()}{i} room={word()}7 token: {i}00000 {prose(10)}") for i in range(60)]
    docs = documents(rows).withColumn("secrets", F.lit(1)).withColumn("_secrets", F.lit(2))
    found = scan_secrets(docs)
    assert {(r.doc_id, r.value) for r in found.collect()} == set(secrets.items())
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    masked = mask_secrets(nameless, scan_secrets(nameless))
    assert masked.columns == docs.columns and masked.where("text like '%[SECRET]%'").count() == 60


def test_every_secret_of_a_word_is_found(documents, prose):
    rng = random.Random(7)
    token = lambda: "b2" + "".join(rng.choice("0123456789abcdef") for _ in range(38))  # made-up credentials
    links = {i: token() for i in range(40)}
    packed = {100 + i: [token() for _ in range(3)] for i in range(20)}
    rows = [(i, f"{prose(5)} https://example.com/articles/2024/summer-report?token={t} {prose(5)}") for i, t in links.items()]
    rows += [(i, "{" + ",".join(f'"api_key{k}":"{t}"' for k, t in enumerate(ts)) + "}") for i, ts in packed.items()]
    rows += [(200 + i, f"{prose(10)} {rng.randrange(10**15, 10**16)} {prose(10)}") for i in range(60)]
    docs = documents(rows)
    secrets = scan_secrets(docs)
    found = {(r.doc_id, r.value) for r in secrets.collect()}
    assert found >= {*links.items(), *((i, t) for i, ts in packed.items() for t in ts)}
    assert mask_secrets(docs, secrets).where("text rlike 'b2[0-9a-f]{38}'").count() == 0


def test_common_words_come_from_all_documents(documents):
    name = lambda i: "zz" + chr(97 + i // 26) + chr(97 + i % 26)
    docs = documents([(i, f"the {name(i // 100)}" if i % 100 == 0 else "the") for i in range(5000)])
    assert common_words(docs) == ["the", *(name(i) for i in range(50))]


def test_every_document_has_a_part_in_the_latent_directions(documents, prose, spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    fit = decontamination.latent_directions

    def counted(texts):
        seen.add(texts.count())
        return fit(texts)

    monkeypatch.setattr(decontamination, "latent_directions", counted)
    item = prose(30) + "."
    rows = [(k, prose(12)) for k in range(7_000)] + [(7_000, f"{prose(40)} {item} {prose(40)}")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_matches(documents(rows), benchmark).collect()] == [(7_000, 1)]
    assert seen.value == len(rows) + 1
