"""Token counts and ids against the tokenizer libraries, and round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from dropwatch.llm.byte_bpe import Encoder, Vocabulary, with_decoded_text, with_round_trip, with_token_ids
from dropwatch.llm.token_counts import _Lengths, count_tokens, read_pieces, with_token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def strange_texts():
    """Made-up texts of characters that tokenizers treat in special ways."""
    rng = random.Random(3)
    odd = list("  \t\n\r\v\f\x00\x1c\x1f\x85\xa0᠎  ▁'sStTdD.,!?<|>0159²½éÉßñ日本語한국אבג́😀👍🏽‍") + [
        "'s", "'ll", "<|endoftext|>", "<s>", "</s>", "the ", " and", "ing", "    ", "aaaa", "...."]
    texts = ["".join(rng.choice(odd) for _ in range(rng.randint(1, 60))) for _ in range(1500)]
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 12))) for _ in range(3000)]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(200)]
    return ["", " ", "a", "a" * 5000, " " * 3000, "é" * 999, "日本" * 2000, *texts]


def test_counts_equal_the_library():
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    lengths = _Lengths(read_pieces(path))
    for text in strange_texts():
        assert count_tokens(text, lengths) == len(library.encode(text)), repr(text)


def test_ids_and_decoding_equal_the_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encoder = Encoder(Vocabulary.from_file(path))
    texts = strange_texts()
    for text, packed in zip(texts, encoder.encode(texts)):
        assert list(memoryview(packed).cast("i")) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_document_columns(documents):
    rows = [(1, None), (2, ""), (3, "Hello  world<|endoftext|>\n"), (3, "é 日本"), (None, "x")]
    docs = documents(rows).withColumnRenamed("lang", "decoded").withColumnRenamed("source", "n_tokens")
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    out = with_decoded_text(with_token_ids(docs, path), path).collect()
    assert sorted((r.text or "", r.decoded) for r in out) == sorted((t or "", t or "") for _, t in rows)
    assert {len(r.token_ids) for r in out if not r.text} == {0}
    assert sorted(map(str, with_round_trip(docs, path).select(*out[0].asDict()).collect())) == sorted(map(str, out))
    assert with_round_trip(docs.where("false"), path).count() == 0
    odd = with_token_ids(docs, path).selectExpr("doc_id", "case doc_id when 1 then null else array(447, 999999) end "
                                                          "token_ids")
    assert {r.doc_id: r.decoded for r in with_decoded_text(odd, path).collect()} == {
        1: None, 2: "�", 3: "�", None: "�"}
    counted = with_token_counts(docs, os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert counted.columns == ["doc_id", "text", "decoded", "n_chars", "n_tokens"]
    assert {r.n_tokens for r in counted.collect() if not r.text} == {0}
    assert with_token_counts(docs.where("false"), os.path.join(FOLDER, "piece_bpe_32k.model")).count() == 0
    assert with_token_ids(docs.where("false"), path).count() == 0
