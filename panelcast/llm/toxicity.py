"""Score texts for toxicity: misspelled terms, weighed by what stands around them.

A lexicon of abusive terms is learned from labelled documents: whole words, and
stems that many endings follow. Its trie is intersected with the Levenshtein
automaton of one edit, so one pass over a word's letters tells whether it is a
term, a stem with any ending, or a misspelling of either. A hit counts as a
quotation if its context window has the marks that open and close one around it, and as
piled up if another hit is in the window. A logistic model weighs the hits.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import fingerprints
from panelcast.session import cut_lineage

#: The most labelled documents that the lexicon and the model are fitted on, taken by a hash of doc_id.
FIT_ROWS = 20_000

#: Tasks that split the texts of that sample into words.
PARTS = 32

#: A term is in this many toxic texts at least, near copies counted once, and so many times as
#: often in toxic texts as in others. ``CHANCE`` bounds the odds that any candidate gets there by luck.
LEAST_TEXTS = 5
LEAST_RATIO = 20.0
CHANCE = 0.01

#: Letters of a stem, and the words that have to follow from it.
STEM_LETTERS = (4, 7)
STEM_WORDS = 4

#: Letters from which a term is also found with an edit, and words to either side of a hit.
EDITED_LETTERS = 5
WINDOW = 8

TOKEN = re.compile(r"[\w@$]+")

#: A quotation within a line, from its opening mark to the next mark that closes it. An
#: apostrophe within a word closes none.
QUOTED = re.compile(
    r"""(?<!\w)"(?=\S)[^"\n]*"(?!\w)|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»"""
    r"""|(?<!\w)'(?=\w)(?:[^'\n]|(?<=\w)'(?=\w))*'(?!\w)|‘(?:[^‘’\n]|(?<=\w)’(?=\w))*’"""
)


class Lexicon:
    """A trie of terms, walked together with the Levenshtein automaton of one edit.

    A state is the set of trie nodes reached so far with the edits spent; each
    is worked out when a word first gets there, and then looked up. Most words
    end in the empty state after a few letters.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        """Terms are whole words; those that end in ``*`` are stems."""
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, bool] = {}  # node: whether any ending may follow
        self.depth = [0]
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.children[node][letter]
            if node:
                self.ends[node] = self.ends.get(node, False) or term.endswith("*")
        start = self._with_left_out({(0, 0)})
        self.states: list[tuple[frozenset, int]] = [(start, self._stem(start))]
        self.number = {self.states[0]: 0}
        self.steps: list[dict[str, int]] = [{}]

    def _with_left_out(self, nodes: set[tuple[int, int]]) -> frozenset:
        """Also the nodes reached if the word lacks a letter."""
        return frozenset(nodes | {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values()})

    def _edits(self, nodes: frozenset, stems: bool) -> int:
        """The fewest edits to the end of a term; 2 if there is none."""
        return min((e for n, e in nodes if n in self.ends and (self.ends[n] or not stems) and (not e or self.depth[n] >= EDITED_LETTERS)), default=2)

    def _stem(self, nodes: frozenset) -> int:
        return self._edits(nodes, stems=True)

    def _step(self, state: int, letter: str) -> int:
        nodes, stem = self.states[state]
        after = set()
        for node, edits in nodes:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        after = self._with_left_out(after)
        new = (after, min(stem, self._stem(after)))
        if new not in self.number:
            self.number[new] = len(self.states)
            self.states.append(new)
            self.steps.append({})
        self.steps[state][letter] = self.number[new]
        return self.number[new]

    def edits(self, word: str) -> int:
        """0 if the word is a term or has a stem, 1 if one edit makes it so, else 2."""
        state, steps = 0, self.steps
        for letter in word:
            following = steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.states[state][0]:
                break
        nodes, stem = self.states[state]
        return min(stem, self._edits(nodes, stems=False))


def _quoted(text: str, places: list[int]) -> set[int]:
    """Those of the places (numbers of tokens, ascending) within a quotation whose marks are both in the window."""
    marks = [m.span() for m in QUOTED.finditer(text)]
    if not marks:
        return set()
    tokens = [m.span() for m in TOKEN.finditer(text)]
    found = set()
    for place in places:
        k = bisect_right(marks, tokens[place]) - 1
        # The text from the first to the last word of the window, and a mark at either side.
        first, last = tokens[max(0, place - WINDOW)][0] - 1, tokens[min(len(tokens) - 1, place + WINDOW)][1] + 1
        if k >= 0 and first <= marks[k][0] and tokens[place][1] <= marks[k][1] <= last + 1:
            found.add(place)
    return found


def features(text: str, lexicon: Lexicon, known: dict[str, int]) -> list[float]:
    """Hits of a text: exact, misspelled, quoted, piled up, and exact ones by length."""
    lower = text.lower()
    tokens = TOKEN.findall(lower)
    hits = []
    for place, token in enumerate(tokens):
        edits = known.get(token)
        if edits is None:
            edits = known[token] = lexicon.edits(token)
        if edits < 2:
            hits.append((place, edits))
    in_quotation = _quoted(lower, [place for place, _ in hits]) if hits else set()
    exact = misspelled = quoted = piled = 0
    for k, (place, edits) in enumerate(hits):
        if place in in_quotation:
            quoted += 1
        elif edits:
            misspelled += 1
        else:
            exact += 1
        piled += any(0 <= i < len(hits) and abs(hits[i][0] - place) <= WINDOW for i in (k - 1, k + 1))
    logs = [math.log1p(n) for n in (exact, misspelled, quoted, piled)]
    return [1.0, *logs, float(exact > 0), float(misspelled > 0), exact / math.sqrt(len(tokens) + 1)]


@dataclass
class Model:
    """The learned lexicon and the weight of each feature."""

    terms: list[str]
    weights: np.ndarray


def _scan(terms: list[str], weights: np.ndarray | None, name: str):
    """Features of each text or, with weights, its score, in a column of that name."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, known = Lexicon(terms), {}
        for batch in batches:
            found = []
            for text in batch.column("text"):
                if len(known) > 200_000:
                    known.clear()
                found.append(features(text.as_py() or "", lexicon, known))
            if weights is None:
                column = pa.array(found, pa.list_(pa.float64()))
            else:
                sums = np.array(found).reshape(-1, len(weights)) @ weights
                column = pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
            kept = [c for c in batch.schema.names if c != "text"]
            yield pa.record_batch([*[batch.column(c) for c in kept], column], [*kept, name])

    return scan


def _different(train: DataFrame) -> DataFrame:
    """One text for each label and smallest shingle hash, which most near copies of a text share."""
    lowest = F.get(fingerprints.sketch(F.col("text")), F.lit(0))
    texts = train.groupBy(F.xxhash64("text").alias("doc_id"), "text").agg(F.max("toxic").alias("toxic"))
    texts = cut_lineage(texts.repartition(PARTS).withColumn("lowest", lowest), "texts")
    kept = texts.groupBy("lowest", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return texts.join(kept.select("doc_id"), "doc_id", "left_semi").drop("lowest")


def _terms(train: DataFrame) -> list[str]:
    """Words and stems that mark toxic texts, fewer than the words of the sample that ``FIT_ROWS`` bounds."""
    # Words take far more work than their texts' size suggests, so Spark would use too few tasks by itself.
    texts = cut_lineage(_different(train).repartition(PARTS), "different")
    lower = F.lower(F.coalesce("text", F.lit("")))
    found = F.regexp_extract_all(lower, F.lit(r"(\p{L}+)"), F.lit(1))
    pairs = F.arrays_zip(found.alias("word"), F.concat(F.array(F.lit("")), found).alias("before"))
    # Of the texts that have a word after the same other word, one counts: a shared passage makes no term either.
    places = texts.select("doc_id", "toxic", F.inline(pairs)).where("word IS NOT NULL").groupBy("word", "before", "toxic").agg(F.min("doc_id").alias("doc_id"))
    used = places.select("word", "toxic", "doc_id").distinct()
    words = used.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
    words = cut_lineage(words.repartition(PARTS), "words")
    least, most = STEM_LETTERS
    lengths = F.sequence(F.lit(least), F.least(F.lit(most), F.char_length("word")))
    stems = words.where(F.char_length("word") >= least).select(F.explode(F.transform(lengths, lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*")))).alias("term"), "toxic", "all")
    stems = stems.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"), F.count_if(F.col("toxic") > 0).alias("words")).where(F.col("words") >= STEM_WORDS).drop("words")
    counts = texts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    toxic, clean = counts["toxic"] or 0, counts["all"] - (counts["toxic"] or 0)
    if not toxic or not clean:
        return []
    candidates = cut_lineage(words.withColumnRenamed("word", "term").unionByName(stems), "candidates")
    ratio = (F.col("toxic") / F.lit(toxic + 1)) / ((F.col("all") - F.col("toxic") + 0.5) / F.lit(clean + 1))
    # Chernoff's bound on the chance that so many of a term's texts are toxic if it has no bearing on that.
    part = lambda n, share: F.when(n > 0, n * F.ln(n / F.col("all") / F.lit(share))).otherwise(0.0)
    evidence = part(F.col("toxic"), toxic / counts["all"]) + part(F.col("all") - F.col("toxic"), clean / counts["all"])
    needed = math.log(max(candidates.count(), 1) / CHANCE)
    chosen = candidates.where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO) & (evidence >= needed))
    terms = [r["term"] for r in chosen.select("term").collect()]
    # A word or longer stem says nothing more where a shorter stem matches.
    stems = {t for t in terms if t.endswith("*")}
    return sorted(t for t in terms if not any(t[:n] + "*" in stems for n in range(least, len(t.rstrip("*")) + (not t.endswith("*")))))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the labels given (``doc_id``, ``toxic``), up to ``FIT_ROWS`` of them.

    Only ``text`` and ``toxic`` are learned from. Null labels are left out; of
    several for a document, the highest counts.
    """
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    train = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled")
    terms = _terms(train)
    rows = train.mapInArrow(_scan(terms, None, "found"), "toxic int, found array<double>").toPandas()
    if rows.empty:
        return Model([], np.array([-3.0, 0, 0, 0, 0, 0, 0, 0]))
    x, y = np.array(rows["found"].tolist()), rows["toxic"].to_numpy(float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method, with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return Model(terms, weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Replace the column ``text`` by ``score``, the probability that the text is toxic.

    Null texts count as empty. A column ``score`` that ``docs`` has is replaced.
    """
    schema = docs.drop("text", "score").withColumn("score", F.lit(0.0)).schema
    return docs.drop("score").mapInArrow(_scan(model.terms, model.weights, "score"), schema)
