"""Hard negatives against scoring every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score string"


def _expected(rows: list[tuple]) -> list[tuple]:
    known = {}
    for vec_id, label, vector, _ in sorted((r for r in rows if None not in r[:3] and None not in r[2]), key=lambda r: r[:3]):
        known.setdefault(vec_id, (label, vector))
    found = []
    for anchor, (label, vector) in known.items():
        if anchor % 10 == 0:
            scores = {k: sum(x * y for x, y in zip(vector, other, strict=False)) for k, (_, other) in known.items()}
            order = sorted((k for k in known if k != anchor), key=lambda k: (-scores[k], k))
            for positive in [k for k in order if known[k][0] == label][:5]:
                p = scores[positive]
                some = [k for k in order if known[k][0] != label and 30 * p <= 100 * scores[k] <= 90 * p][:10]
                found += [(anchor, positive, rank, k, p, scores[k]) for rank, k in enumerate(some, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors around a few centres, with many ties, one hot vector, and odd rows."""
    rng = random.Random(6)
    centres = [[rng.randrange(-9, 10) for _ in range(6)] for _ in range(5)]
    rows = [(k, rng.choice((0, 0, 1, 2)), [x + rng.randrange(-3, 4) for x in rng.choice(centres)], "") for k in range(500)]
    rows += [(k, k % 3, centres[0], "") for k in range(500, 700)]
    rows += [(700, 9, centres[1], ""), (710, None, centres[1], ""), (720, 1, None, ""), (730, 1, [None, 1], ""), (740, 1, [], ""), (750, 1, [5, 5], ""), (760, 0, [0] * 6, ""), (None, 1, centres[1], "")]
    rows += [(770, 1, [2**40, 3, 0, 0, 0, 1], ""), rows[0], rows[0], (10, 2, centres[3], ""), (-10, 1, centres[2], "")]
    return rows


@pytest.mark.parametrize("blocks", [(2048, 16384), (17, 90)])
def test_mined_equal_all_pairs(spark, rows, blocks, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "VECTOR_BLOCK", blocks[1])
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    want = _expected(rows)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert len(want) > 1000


def test_none_to_mine(spark, rows):
    for some in ([], rows[:1], rows[1:4]):
        assert hard_negatives.mine(spark.createDataFrame(some, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
