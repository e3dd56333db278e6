"""Shards, mixes, archives, tool calls and vectors on small rows, odd ones among them."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import archives, mixing, range_join, sharding, tool_calls
from panelcast.session import cut_lineage


def test_shards_are_even_and_keep_links_together(spark):
    # A third of the rows share one link; others come in groups of two to six.
    links = [1] * 300 + [2 + k // (2 + k % 5) for k in range(300)] + [None] * 303
    docs = cut_lineage(spark.createDataFrame([(k, v, "x") for k, v in enumerate(links)], "doc_id long, link long, slot2 string"))
    got = sharding.even_shards(docs, 10).toPandas()
    assert sorted(got["doc_id"]) == list(range(len(links)))
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and len(shard) in (90, 91)
    small = got[got["link"] > 1].groupby("link")["shard"].nunique()
    assert (small == 1).mean() > 0.9


def test_large_links_fill_few_shards(spark):
    # 75 rows a shard: links of 1000, 100 and 60 rows among documents without links.
    links = [1] * 1000 + [2] * 100 + [3] * 60 + [None] * 1840
    docs = cut_lineage(spark.createDataFrame(list(enumerate(links)), "doc_id long, link long"))
    got = sharding.even_shards(docs, 40).toPandas()
    assert set(got.groupby("shard").size()) == {75}
    assert got.groupby("link")["shard"].nunique().to_dict() == {1: 14, 2: 2, 3: 1}


def test_links_stay_together_where_all_documents_have_copies(spark):
    docs = cut_lineage(spark.createDataFrame([(k, k // 3) for k in range(3000)], "doc_id long, link long"))
    got = sharding.even_shards(docs, 10).toPandas()
    assert set(got.groupby("shard").size()) == {300} and not got.duplicated(["shard", "slot"]).any()
    assert (got.groupby("link")["shard"].nunique() > 1).sum() <= 10


def test_shards_of_few_rows_and_none(spark):
    schema = "doc_id long, link long"
    few = sharding.even_shards(cut_lineage(spark.createDataFrame([(1, 5), (1, 5), (None, 5)], schema)), 8).toPandas()
    assert len(few) == 3 and few["shard"].nunique() == 3 and set(few["slot"]) == {0}
    assert sharding.even_shards(cut_lineage(spark.createDataFrame([], schema)), 8).count() == 0


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(2)
    rows = [(k, ("a", "b", "c", None)[min(k % 7, 3)] if k > 20 else "tiny", int(n)) for k, n in enumerate(rng.geometric(0.01, 4000))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(5)
    got = mixing.mix(docs).toPandas()
    assert got["copies"].max() <= 3 and len(got) == len(rows)
    total, targets = 0.0, {}
    for source, part in got.groupby("source", dropna=False):
        target = part["target"].iloc[0]
        targets[source] = target
        assert part["source_size"].iloc[0] == part["size"].sum() and target <= 3 * part["size"].sum() + 1e-6
        assert (part["copies"] * part["size"]).sum() == pytest.approx(target, abs=float(part["size"].max() + 1))
        total += target
    assert total == pytest.approx(got["size"].sum())
    assert targets["tiny"] == 3 * got[got["source"] == "tiny"]["size"].sum()
    again = mixing.mix(docs.repartition(2)).toPandas().set_index("doc_id")["copies"]
    assert again.sort_index().equals(got.set_index("doc_id")["copies"].sort_index())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_arc_files_become_warc_records(spark, scratch):
    # Made-up archives: two versions joined end to end, with a payload that looks like headers.
    page = b"HTTP/1.1 200 OK\r\nX-Number: %d\r\n\r\n%s"
    body = b"WARC/1.0\r\n\r\nfiledesc: " + bytes(range(256))
    records = [(b"http://a.example/", page % (1, body)), (b"dns:a.example", b"a. 60 IN A 192.0.2.1"), (b"https://b.example/", page % (2, body)), (b"http://c.example/", page % (3, b"short")), (b"http://d.example/", page % (4, b"short"))]
    data = b""
    for version, some in ((b"1", records[:2]), (b"2", records[2:])):
        more = b"" if version == b"1" else b" 200 - - 0 x.arc"
        start = version + b" 0 maker\nURL ...\n"
        data += b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain%s %d\n%s\n" % (more, len(start), start)
        for url, block in some:
            data += b"%s 192.0.2.7 20010203040506 text/html%s %d\n%s\n" % (url, more, len(block), block)
    with open(f"{scratch}/crawl-2001.arc", "wb") as file:
        file.write(data)
    read = archives.read_arc(spark, scratch)
    number = F.coalesce(F.regexp_extract(F.col("block").cast("string"), r"X-Number: (\d+)", 1).try_cast("long"), F.lit(0))
    archives.write_warc(archives.to_warc(read, number), f"{scratch}/warc")
    back = {r["fields"]["warc-target-uri"]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {u: r["fields"]["warc-type"] for u, r in back.items()} == {"http://a.example/": "response", "dns:a.example": "resource", "https://b.example/": "revisit", "http://c.example/": "response", "http://d.example/": "response"}
    assert back["https://b.example/"]["fields"]["warc-refers-to"] == back["http://a.example/"]["fields"]["warc-record-id"]
    assert bytes(back["http://a.example/"]["block"]) == records[0][1] and back["http://a.example/"]["fields"]["warc-date"] == "2001-02-03T04:05:06Z"
    with pytest.raises(ValueError):
        list(archives.arc_records(data[:-30]))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls.
    calls = [
        (1, 1, "c", "add", '{"b": 2, "a": 1}', ["b"]), (1, 1, "b", "add", '{"a": "x", "z": 1}', ["a", "gone"]), (1, 1, "a", "add", "[1]", None),
        (1, 2, "x", "what", "{}", ["y"]), (1, 2, "y", "add", None, ["x"]), (2, 1, "a", "add", '{"a": 1.5, "b": 1}', []), (2, 5, "a", "add", "{}", []), (2, 1, None, "add", "{}", []),
    ]
    results = [(1, 2, "a", "one"), (1, 3, "a", "later"), (1, 2, "lost", "?"), (2, 2, "a", None)]
    got = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", "a", "integer", True), ("add", "b", "integer", True)], "name string, parameter string, type string, required boolean"),
    )
    rows = {(r["conv_id"], r["call_id"]): r for r in got.collect()}
    assert {k: r["step"] for k, r in rows.items()} == {(1, "a"): 0, (1, "b"): 1, (1, "c"): 2, (1, "x"): None, (1, "y"): None, (2, "a"): 0}
    assert {k: r["problems"] for k, r in rows.items()} == {
        (1, "a"): ["not an object"], (1, "b"): ["missing b", "not integer: a", "unknown z"], (1, "c"): [], (1, "x"): ["unknown tool"], (1, "y"): ["not an object"], (2, "a"): ["not integer: a"],
    }
    assert rows[1, "c"]["json"] == '{"arguments":{"a":1,"b":2},"id":"c","name":"add","result":null}'
    assert json.loads(rows[1, "a"]["json"])["result"] == "one"


def test_arguments_that_are_not_json_are_kept(spark):
    """Made-up calls with broken arguments."""
    texts = ['{"a": 1', '{"a": 1, "a": 2}', "", 'say "hi"\n', "null", None]
    calls = [(1, 1, str(k), "add", text, None) for k, text in enumerate(texts)]
    got = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, needs array<string>"),
        spark.createDataFrame([], "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", "a", "integer", True)], "name string, parameter string, type string, required boolean"),
    )
    rows = {int(r["call_id"]): r for r in got.collect()}
    assert [json.loads(rows[k]["json"])["arguments"] for k in range(6)] == [*texts[:4], None, None]
    assert [rows[k]["problems"] for k in range(6)] == [["not JSON"]] * 4 + [["not an object"]] * 2


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(range_join, "CELL", 40)
    monkeypatch.setattr(range_join, "BLOCK", 25)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    good = [(centres[k % 12] + rng.normal(scale=0.09, size=8)).tolist() for k in range(400)] + [centres[0].tolist()] * 30 + [(centres[0] * 1e-30).tolist()]
    labels = [int(v) for v in rng.integers(0, 2, len(good))]
    unit = np.array(good) / np.linalg.norm(good, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    component = np.arange(len(good))
    while not np.array_equal(component, lower := np.minimum(component, np.where(near, component, len(good)).min(axis=1))):
        component = lower
    bad = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] * 8, good[0]]
    rows = [(k, v, label, 1) for k, (v, label) in enumerate(zip(good, labels))] + [(1000 + k, v, None if v == good[0] else 0, 1) for k, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in range_join.near_vectors(frame).collect()}
    want = {k: (int(near[k].sum()), int(component[k]), component[k] == k) for k in range(len(good))} | {1000 + k: (0, 1000 + k, True) for k in range(len(bad))}
    assert got == want and near.sum() > 1000
    assert range_join.near_vectors(frame.limit(0)).count() == 0


def test_near_copies_with_repeated_ids(spark):
    # Made-up texts: 5 stands for two documents, one of them a copy of 1; 7 is there twice, and 8 is a copy of 9's first text.
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(30)) for name in "abcd")
    rows = [(1, one), (5, one + " more"), (5, two), (7, three), (7, three), (8, four), (9, four), (9, two + " more"), (10, None), (10, None), (None, one)]
    docs = spark.createDataFrame([(k, text, "en", "web", 1) for k, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (5, two), (7, three), (8, four), (10, None), (None, one)], key=str)


def test_pipeline_keeps_clean_documents(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:2]:
        after = cut_lineage(stage(spark, kept, sf_tiny))
        assert after.columns == docs.columns and 0 < after.count() <= kept.count()
        kept = after
    assert kept.count() > 0.6 * docs.count()
    assert corpus_pipeline.run(spark, sf_tiny).where(F.col("n_tokens") != F.size("ids")).count() == 0


def test_vectors_of_many_dimensions_are_not_copied_to_every_cell(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(600, 64))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    written = []

    def counted(df, name="step"):
        written.append(cut_lineage(df, name))
        return written[-1]

    monkeypatch.setattr(range_join, "CELL", 20)
    monkeypatch.setattr(range_join, "cut_lineage", counted)
    assert range_join.near_vectors(frame).where("n_links = 0 AND kept").count() == 600
    assert max(table.count() for table in written) == 600
