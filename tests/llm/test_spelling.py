"""Spelling variants against a search of all words that one edit can make. Words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from tickwise.llm.spelling import count_words, group_variants, letter_runs


def edits(word: str, letters: str) -> set[str]:
    """All words at one inserted, deleted or replaced letter from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {w: sorted((-counts[o], o) for o in edits(w, letters) if o in counts) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= times * counts[w] else None for w in counts}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_variants_equal_all_edits(spark):
    draw = random.Random(3)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))): draw.choice([2, 3, 20, 200, 2000, 20000]) for _ in range(600)}
    words |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "bab" * 40: 3, "bab" * 39 + "ba": 30, "bab" * 39 + "bbb": 300, "baab" * 500: 2, "baab" * 499 + "bab": 40}
    table = spark.createDataFrame([(w, n, "x", 1) for w, n in words.items()], "word string, n long, form string, kind int")
    got = {r.word: tuple(r)[1:] for r in group_variants(table).collect()}
    assert got == plain(words)
    assert max(len(w) for w in words if got[w][0]) > 1000 and any(got[w][1] != got[w][0] for w in words if got[w][0])


def test_words_of_texts(spark):
    texts = [None, "", "1234 --", "Straßen straßen STRAßEN", "Éclairage éclairage x9abcdefg_abcdefg", "word" * 50_000, "×÷abcdefg"] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert {r.word: r.n for r in count_words(letter_runs(docs)).collect()} == {w: n for w, n in expected.items() if n > 1}
    assert group_variants(count_words(letter_runs(docs.limit(0)))).count() == 0
