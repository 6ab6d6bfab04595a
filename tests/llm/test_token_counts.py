"""Token counts against the tokenizer library on whole texts."""

from __future__ import annotations

import os

import pytest

from tickwise.llm import token_counts
from tickwise.llm.tokens import Encoder

TEXTS = ["", None, "  ", "Don't stop: it's 3.14!", "a<|endoftext|>b <|startoftext|> c", "x | y|z ||", "É\u0301 e\u0301\u2003=\u0338 \u0301x",
         "ΣΑΣ İstanbul ß", "word " * 30_000, "unbroken" * 20_000, "in, IN. don't! a's? e\u0301, x9. <|endoftext|>. a** ,. (a) é!* a|. a.b.", "tab\tand\nline\x0bfeeds\x85 \x1c.", "日本語 テキスト 한국어"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, path, limit=20).collect()
    if name.endswith(".json"):
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    else:
        import sentencepiece
        expected = {i: len(sentencepiece.SentencePieceProcessor(model_file=path).encode(t or "")) for i, t in enumerate(TEXTS)}
    assert sorted((r.doc_id, r.n_tokens) for r in got) == sorted((i, expected[i]) for i, _ in rows)
    assert all(r.n_bytes == len((TEXTS[r.doc_id] or "").encode()) and r.over_limit == (r.n_tokens > 20) for r in got)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_words_beyond_the_kept_ones(monkeypatch):
    monkeypatch.setattr("tickwise.llm.tokens.KEPT_WORDS", 3)
    monkeypatch.setattr("tickwise.llm.tokens.BATCH_BYTES", 8)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    small, texts = Encoder(path, lengths=True), [b"one two", b"three four five six", b"one six seven"]
    counts = [0, 0, 0]
    for i, part in small.parts(texts):
        counts[i] += sum(part)
    assert counts == [2, 4, 3] and len(small.known) <= 3
