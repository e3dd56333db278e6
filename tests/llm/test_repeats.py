"""Repeated passages against a plain count of all word sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from panelcast.llm import repeats

LEAST = 35


def _expected(rows: list[tuple], least: int) -> list[tuple]:
    """Per row: its words, how many are removed, and the others."""
    texts = [(text or "").encode().split() for _, text, *_ in rows]
    seen = Counter(tuple(words[i : i + least]) for words in texts for i in range(len(words) - least + 1))
    found = []
    for (doc_id, *_), words in zip(rows, texts, strict=True):
        removed = {k for i in range(len(words) - least + 1) if seen[tuple(words[i : i + least])] > 1 for k in range(i, i + least)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in removed).decode()
        found.append((doc_id, len(words), len(removed), kept))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts that share passages, edited copies, exact copies, repeats within a text, and odd rows."""
    rng = random.Random(3)

    def words(n: int) -> list[str]:
        return [rng.choice(("a", "the", "of")) if rng.random() < 0.2 else "".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]

    passages = [words(n) for n in (34, 35, 36, 50, 120, 400)]
    texts = []
    for _ in range(60):
        parts = words(rng.randrange(0, 90))
        for passage in rng.sample(passages, rng.randrange(0, 4)):
            start = rng.randrange(0, len(passage) // 2)
            parts += passage[start : start + rng.randrange(30, 200)] + words(rng.randrange(0, 60))
        texts.append(parts)
    for copy in range(40):
        edited = list(passages[5])
        for _ in range(copy % 9):
            edited[rng.randrange(len(edited))] = "new" + str(rng.random())
        texts.append(edited)
    texts += [["same"] * 34, ["same"] * 35, ["same"] * 60, ["x", "y"] * 40, passages[4] + passages[4], ["naïve\xa0word", "日本"] * 25, ["W" * 5000] + passages[3]]
    rows = [(k, rng.choice((" ", "\n", " \t ")).join(parts)) for k, parts in enumerate(texts)]
    rows += [(1000, None), (1001, ""), (1002, " \n "), (None, rows[3][1]), (None, " ".join(words(50))), rows[5], rows[5], (5, " ".join(words(40)))]
    return [(doc_id, text, "start") for doc_id, text in rows]


def _found(spark, rows: list[tuple], **settings) -> list[tuple]:
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string").repartition(5)
    return sorted((tuple(r) for r in repeats.without_repeats(docs, **settings).collect()), key=str)


def test_repeats_equal_brute_force(spark, rows):
    want = _expected(rows, LEAST)
    assert _found(spark, rows) == want
    assert 0 < sum(r[2] for r in want) < sum(r[1] for r in want)


@pytest.mark.parametrize("least", [1, 12])
def test_short_passages(spark, rows, least):
    assert _found(spark, rows, least=least) == _expected(rows, least)


def test_equal_hashes_of_different_words(spark, rows):
    """With hashes of six bits, nearly all steps look alike; the words at their places tell them apart."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, path string")
    exact, weak = (repeats.repeated_passages(docs, bits=bits).collect() for bits in (64, 6))

    def covered(passages) -> set:
        return {(r["doc"], r["text_id"], k) for r in passages for k in range(r["start"], r["start"] + r["n_words"])}

    assert covered(exact) == covered(weak)


def test_passages_name_their_places(spark, rows):
    texts = {k: (text or "").encode().split() for k, text, _ in rows if k is not None and k != 5}
    docs = spark.createDataFrame([r for r in rows if r[0] in texts], "doc_id long, text string, path string")
    words: dict[bytes, set] = {}
    for r in repeats.repeated_passages(docs).collect():
        words.setdefault(bytes(r["digest"]), set()).add(tuple(texts[r["doc"]][r["start"] : r["start"] + r["n_words"]]))
    assert words and all(len(same) == 1 for same in words.values())


def test_long_texts_are_walked_in_pieces(monkeypatch):
    """Pieces cut steps, but no edge is lost or walked twice."""
    text = " ".join(random.Random(1).choices("abcdefgh", k=5000)).encode()
    monkeypatch.setattr(repeats, "PIECE", 700)
    walked = [k for start, edges, *_ in repeats.steps(text) for s, n in zip(start, edges, strict=True) for k in range(s, s + n)]
    assert walked == list(range(5000 - LEAST + 1))


def test_no_documents(spark, rows):
    assert _found(spark, rows[:1]) == _expected(rows[:1], LEAST)
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0
