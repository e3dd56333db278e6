"""Fingerprints, near copies, page texts, tokens and toxicity on small rows, odd ones among them."""

from __future__ import annotations

import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from panelcast.llm import bpe, fingerprints, html_text, jaccard_join, toxicity

DOCS = "doc_id long, text string, source string, component_id string"


def _words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Unrelated texts, chains of edited copies, exact copies, a shared passage, and odd rows."""
    rng, passage, rows = random.Random(5), " ".join(_words(99, 60)), []
    for group in range(12):
        words = _words(group, 150)
        for _ in range(8):
            words = list(words)
            for _ in range(rng.choice((0, 1, 4, 9))):
                words[rng.randrange(len(words))] = "new" + str(rng.random())[2:6]
            rows.append(" ".join(words))
    rows += [" ".join(_words(100 + k, 90)) + " " + passage for k in range(70)]
    rows += [None, "", " \t\n", "one two", "One  TWO", "one\xa0two", "a b c d e", "a b c d f", " ".join(_words(7, 30000))]
    rng.shuffle(rows)
    return [(k * 3, text) for k, text in enumerate(rows)]


def test_near_copies_equal_brute_force(spark, texts):
    sets = {k: _shingles(t) for k, t in texts}
    component = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[b] < component[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a], changed = component[b], True
    docs = spark.createDataFrame([(k, t, None, "clash") for k, t in texts], DOCS).repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.join_documents(docs).collect()}
    assert got == {k: (len(sets[k]), component[k]) for k in sets}
    assert len(set(component.values())) < len(component) - 40


def test_near_copies_in_blocks_and_with_long_lists(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(k, t, None, None) for k, t in texts], DOCS)
    plain = {tuple(r) for r in jaccard_join.join_documents(docs).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK", 3)
    monkeypatch.setattr(jaccard_join, "LONG_LIST", 2)
    assert {tuple(r) for r in jaccard_join.join_documents(docs).collect()} == plain


def test_near_copies_of_repeated_rows_and_none(spark):
    rows = [(1, "a b c d e f", None, None)] * 2 + [(2, "a b c d e f", None, None), (None, "x", None, None)]
    got = jaccard_join.join_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got)) == [(1, 2, 1), (1, 2, 1), (2, 2, 1)]
    assert jaccard_join.join_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_fingerprints_estimate_and_merge(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    sketched = docs.withColumn("sketch", fingerprints.sketch(F.col("text"))).cache()
    a, b = sketched.alias("a"), sketched.select(F.col("doc_id").alias("other"), F.col("sketch").alias("theirs"))
    pairs = a.join(b, F.col("other") - F.col("doc_id") == 3).select(
        "doc_id",
        fingerprints.resemblance(F.col("sketch"), F.col("theirs")).alias("alike"),
        fingerprints.containment(F.col("sketch"), F.col("theirs")).alias("within"),
        fingerprints.distinct_shingles(F.col("sketch")).alias("n"),
    )
    text = dict(texts)
    for r in pairs.collect():
        own, other = _shingles(text[r["doc_id"]]), _shingles(text[r["doc_id"] + 3])
        assert r["alike"] == pytest.approx(len(own & other) / len(own | other) if own | other else 1, abs=0.2)
        assert r["within"] == pytest.approx(len(own & other) / len(own) if own else 1, abs=0.25)
        assert r["n"] == pytest.approx(len(own), rel=0.4)
    whole = fingerprints.merge_by(sketched.withColumn("half", F.col("doc_id") % 2), ["half"], "sketch")
    merged = whole.agg(F.collect_list("sketch").alias("s")).select(fingerprints.merge(F.col("s")[0], F.col("s")[1])).first()[0]
    hashes = sorted({h for r in sketched.collect() for h in r["sketch"]})
    assert merged == hashes[: fingerprints.SIZE]


def test_page_layout(spark):
    page = (
        "<title>x</title><style>p{}</style><p>One <b>two</b>\n three<p>Four<br>five<ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul>"
        "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><div hidden>no</div><p style='display: none'>no</p>end &amp; done<pre>  a\n   b</pre>"
    )
    want = "One two three\n\nFour\nfive\n\n- a\n- b\n  3. c\n  4. d\n\nName       N\nlong name  1\n\nend & done\n\n  a\n   b"
    rows = [(1, page, "clash"), (2, None, None), (3, "", None), (4, "<div>" * 20000 + "deep", None), (5, "</p><td>a < b", None)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got == {1: want, 2: "", 3: "", 4: "deep", 5: "a < b"}


@pytest.mark.parametrize(
    ("page", "want"),
    [
        ("<p>So <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></semantics></math> holds", "So x=2 holds"),
        ("<p>Sales<svg><title>no</title><defs><text>no</text></defs><desc/><rect/><text>May</text><text>June<tspan dy=9>July</tspan></text></svg>", "Sales\nMay\nJune July"),
        ("<svg><text visibility=hidden>no</text><g display=none><text>no</text></g></svg>end", "end"),
        ("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p><br>no</div>", "yes"),
        ("<div style='display:none'>no<p style='visibility:visible'>no</p></div>end", "end"),
        ("<p style='backface-visibility:hidden'>yes", "yes"),
        ("<desc>yes</desc>", "yes"),
    ],
)
def test_formulas_drawings_and_visibility(page, want):
    assert html_text.lay_out(page) == want


def test_merged_cells_stay_aligned():
    page = """<table><tr><th colspan=2>Name of the person<th>Age<tr><td>Ann<td>Lee<td>31
        <tr><td rowspan=2>Bo<td>Ray<td>7<tr><td>Roy<td rowspan=0>8<tr><td>Cy<td>Fox<tr><td colspan="x">Di<td>Guy</table>"""
    assert html_text.lay_out(page).split("\n") == [
        "Name of the person  Age",
        "Ann  Lee            31",
        "Bo   Ray            7",
        "     Roy            8",
        "Cy   Fox",
        "Di   Guy",
    ]
    assert html_text.lay_out("<table><tr><td colspan=1000>a<td>b</table>") == "a  b"


@pytest.mark.parametrize(
    "page",
    ["<a " * 350_000, "<p><button>" + "<div>" * 200_000 + "x", "<ul><li>x" * 100_000, "<p><button>" + "</i><span>" * 100_000, "<table><tr><td>x" * 60_000, "<td rowspan=9>" * 70_000, "<!-- " * 200_000],
    ids=lambda page: page[:12],
)
def test_long_malformed_pages(page):
    """Made-up pages of a megabyte; a reading that looks back at each tag would take hours."""
    start = time.process_time()
    html_text.lay_out(page)
    assert time.process_time() - start < 30


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, own = Tokenizer.from_file(path), bpe.Codec(open(path, encoding="utf-8").read())
    rng, parts = random.Random(1), ["a", "The", " ", "  ", "\n", "é", "日本", "😀", "'s", "\x85", "\xa0", "1", "½", "<|endoftext|>", "!!", "\r\n", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3000)] + ["ab" * 20000, " " * 5000]
    for text in texts:
        ids = known.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == text
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate([None, *texts[:50]])], "doc_id long, text string, extra long")
    for r in bpe.decode(bpe.encode(docs, path), path).collect():
        assert r["text"] == ([None, *texts][r["doc_id"]] or "")


def test_merges_take_the_leftmost_lowest_rank():
    vocabulary = {c: i for i, c in enumerate(bpe._byte_signs())} | {"aa": 256, "aaa": 257}
    source = {"model": {"vocab": vocabulary, "merges": [["a", "a"], ["aa", "a"]]}, "added_tokens": []}
    assert bpe.Codec(json.dumps(source)).encode("aaaaa").tolist() == [256, 257]


def test_lexicon_finds_terms_stems_and_one_edit():
    # Harmless words stand in for abusive ones.
    lexicon = toxicity.Lexicon(["turnip", "cab", "pumpk*"])
    found = {w: lexicon.edits(w) for w in ("turnip", "turnp", "tturnip", "turmip", "trunip", "turnips", "cab", "cob", "pumpkins", "pumkins", "dumpkin", "pump", "")}
    assert found == {"turnip": 0, "turnp": 1, "tturnip": 1, "turmip": 1, "trunip": 2, "turnips": 1, "cab": 0, "cob": 2, "pumpkins": 0, "pumkins": 1, "dumpkin": 1, "pump": 1, "": 2}


def test_edits_equal_plain_distance():
    terms, rng = ["turnip", "beetroot", "cab", "leek"], random.Random(4)
    lexicon = toxicity.Lexicon(terms)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, above = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
        return row[-1]

    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(word) + 1)
            word[place : place + rng.randrange(2)] = rng.choice(["", "t", "e", "b"])
        word = "".join(word)
        near = min(distance(word, t) if len(t) >= toxicity.EDITED_LETTERS or word == t else 2 for t in terms)
        assert lexicon.edits(word) == min(near, 2), word


@pytest.mark.parametrize(
    ("text", "is_quoted"),
    [
        ("you turnip", False),
        ('they wrote "turnip" there', True),
        ("they wrote 'you turnip, don't' there", True),
        ("they wrote “you turnip” there", True),
        ("er schrieb „turnip“ dort", True),
        ('"Hi," she said. You turnip. "Bye," he said.', False),
        ("the dogs' turnip isn't the cats' food", False),
        ('a 5" turnip and a 6" one', False),
        ('"' + "far " * 20 + "turnip" + " away" * 20 + '"', False),
    ],
)
def test_quoted_terms_weigh_apart(text, is_quoted):
    """Made-up texts, with a harmless word for an abusive one."""
    found = toxicity.features(text, toxicity.Lexicon(["turnip"]), {})
    assert (found[1] > 0, found[3] > 0) == (not is_quoted, is_quoted)


def test_rare_terms_are_learned_and_copied_words_are_not(spark):
    """Made-up texts: of 1500 toxic ones, few have a rare term; others share a passage or are near copies."""
    rng, rows = random.Random(8), []
    passage = " ".join(_words(1, 30)) + " parsnip " + " ".join(_words(2, 30))
    copied = _words(3, 200) + ["celery"]
    for k in range(4500):
        toxic, words = int(k % 3 == 0), _words(1000 + k, 40)
        if toxic:
            words[rng.randrange(40)] = "turnip" if k < 75 else "beetroot"
            words += [passage] if k % 60 == 0 else []
            if k % 90 == 3:
                words = list(copied)
                words[rng.randrange(200)] = "new"
        rows.append((k, " ".join(words), toxic))
    rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    terms = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic")).terms
    has = lambda word: any(word == t or (t.endswith("*") and word.startswith(t[:-1])) for t in terms)
    assert [has(w) for w in ("turnip", "beetroot", "parsnip", "celery")] == [True, True, False, False]


def test_toxicity_holds_on_documents_without_labels_seen(spark, sf_small):
    docs, labels = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.col("doc_id") % 3 != 0
    model = toxicity.fit(docs, labels.where(seen))
    scored = toxicity.score(docs.select("doc_id", "text"), model).join(labels.where(~seen), "doc_id").toPandas()
    assert ((scored["score"] >= 0.5) == (scored["toxic"] == 1)).mean() >= 0.95
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.5 for r in toxicity.score(odd, model).collect())
    assert toxicity.fit(docs, labels.where("false")).terms == []
