"""The filter audit against filtering row by row."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from panelcast.llm import filter_audit

FAILS = {
    "A": lambda r: len(r["words"]) < 100,
    "B": lambda r: 100 * len(set(r["words"])) < 80 * len(r["words"]),
    "C": lambda r: 100 * sum("A" <= c <= "Z" for c in r["text"]) > 10 * len(r["text"]),
    "D": lambda r: any(c in "#$%&*|" for c in r["text"]),
    "E": lambda r: r["copy"],
}


def _expected(docs: list[tuple], labels: list[tuple]) -> list[tuple]:
    rows = []
    for doc_id, text, lang, _ in docs:
        text = text or ""
        copy = doc_id is not None and any(k is not None and k < doc_id and (t or "") == text for k, t, *_ in docs)
        row = {"text": text, "words": text.encode().split(), "copy": copy, "part": lang or ""}
        row["fails"] = {f for f, fails in FAILS.items() if fails(row)}
        row["good"], row["toxic"] = (any(r[0] == doc_id and r[k] == 1 for r in labels) for k in (1, 2))
        rows.append(row)
    found = []
    for part in {r["part"] for r in rows}:
        mine, lost, some = [r for r in rows if r["part"] == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r["fails"]]
                before = sum(f in r["fails"] for r in mine) - len(gone)
                left = [r for r in left if f not in r["fails"]]
                lost[f] += len(gone)
                some.append((part, "".join(order), step, len(left), len(gone), before, sum(r["fails"] == {f} for r in mine), sum(r["good"] for r in gone), sum(r["toxic"] for r in gone)))
        found += [(*r, lost[r[1][r[2] - 1]]) for r in some]
    return sorted(found)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Made-up texts that fail every set of filters, with copies and odd rows."""
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        n = rng.choice((20, 99, 100, 101, 160))
        pool = n if rng.random() < 0.5 else int(n * 0.79)
        words = [f"w{k % pool}é" for k in range(n)]
        if rng.random() < 0.4:
            words = [w.upper() + "AAA" for w in words]
        if rng.random() < 0.4:
            words[3] += rng.choice("#$%&*|")
        texts.append(rng.choice((" ", "\n")).join(words))
    texts += [None, "", " ", "\xa0", "A" + "b" * 9, "AA" + "b" * 9]
    rows = [(k, text, rng.choice(("en", "de", None, "")), 1) for k, text in enumerate(texts)]
    return rows + [(None, texts[0], "en", 1), (None, texts[0], "en", 1), rows[0], rows[7], (7, texts[8], "en", 1)]


def test_audit_equals_filtering(spark, docs):
    rng = random.Random(2)
    labels = [(k, rng.choice((0, 1, None)), rng.choice((0, 1, None))) for k in range(0, 200, 2)] + [(2, 1, 1), (None, 1, 1)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, lang string, part int").repartition(4)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = sorted(tuple(r) for r in filter_audit.audit(filter_audit.judged(rows, marks), filter_audit.FILTERS).collect())
    want = _expected(docs, [r for r in labels if r[0] is not None])
    assert len(got) == 3 * 600 and got == want
    assert all(any(r[k] for r in got) for k in range(3, 10))


def test_audit_of_nothing(spark):
    rows = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.judged(rows, marks), filter_audit.FILTERS).count() == 0


def test_too_many_filters(spark):
    with pytest.raises(ValueError):
        filter_audit.audit(spark.createDataFrame([], "part string, failed int, good int, toxic int"), "ABCDEFGHI")
