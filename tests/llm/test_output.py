"""Operators that place, mix or write rows: exact laws and round trips on small made-up rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldsheet.llm import mixing, sharding, site_templates, token_order


def test_matrix_has_exact_sums_and_hypergeometric_means():
    rows = [100, 0, 57, 43]
    total = np.zeros((4, 3))
    for seed in range(300):
        matrix = np.array(sharding.communication_matrix(rows, 3, seed))
        assert matrix.sum(axis=1).tolist() == rows and matrix.sum(axis=0).tolist() == [67, 67, 66]
        total += matrix
    assert np.abs(total / 300 - np.outer(rows, [67, 67, 66]) / 200).max() < 1
    rng = np.random.default_rng(0)
    assert abs(sharding.hypergeometric(10**10, 3 * 10**10, 10**6, rng) - 250_000) < 5_000


@pytest.mark.parametrize("n", [0, 1, 1000])
def test_shards_are_even_and_slots_gapless(spark, n):
    df = spark.range(n).select((F.col("id") % 700).alias("id"), F.lit("mine").alias("slot"), F.lit(None).cast("string").alias("x"))
    placed = sharding.shuffle_into_shards(df, 7, rows_per_range=100).collect()
    by = Counter(r["shard"] for r in placed)
    assert len(placed) == n and (not n or max(by.values()) - min(by[s] for s in range(7)) <= 1)
    assert sorted((r["shard"], r["slot"]) for r in placed) == [(s, k) for s in sorted(by) for k in range(by[s])]
    again = sharding.shuffle_into_shards(df.repartition(5), 7, rows_per_range=100).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, placed)) if n < 700 else len(again) == n


def test_targets_stop_at_twice_the_source():
    got = mixing.share_targets([100, 1000, 0, 400], [3, 1, 2, 3], 2250, 2)
    assert got[0] == 200 and got[2] == 0 and sum(got) == pytest.approx(2250) and got[3] == 800


def test_flow_prefers_fresh_words_and_shared_patterns():
    patterns = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.route_words(patterns, {"a": 120, "b": 90}, 2) == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert mixing.route_words(patterns, {"a": 0, "b": 500}, 2) == {("a",): 0, ("a", "b"): 200, ("b",): 20}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), ["a", "b", None][i % 3]) for i in range(600)] + [(600, None, "a"), (601, "", None)]
    docs = spark.createDataFrame(rows, "id long, text string, source string")
    got = mixing.mix_sources(docs, "text", "id", F.array("source"), [3.0, 1.0, 2.0]).collect()
    assert len(got) == len(rows) and all(0 <= r["copies"] <= 2 for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r["sources"] == [source]]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["targets"][0], rel=0.01)
    assert mixing.mix_sources(docs.limit(0), "text", "id", F.array("source"), [1.0]).count() == 0


def test_permutation_is_a_bijection():
    for total in (1, 2, 3, 17, 1000, 4097):
        assert sorted(token_order.permute(np.arange(total), total, 5).tolist()) == list(range(total))
    assert token_order.permute(np.arange(1000), 1000, 5).tolist() != token_order.permute(np.arange(1000), 1000, 6).tolist()


def test_token_shards_hold_every_text_once(spark, tmp_path):
    # a small made-up vocabulary: every byte is a token
    import base64

    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    texts = [f"text {i}  with ünicode" * (i % 9) for i in range(200)] + [None, "", "same", "same"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    ordered = token_order.tokenize_in_training_order(docs, "text", str(ranks), length=64, per_shard=10)
    shards = token_order.write_shards(ordered, str(tmp_path / "out")).orderBy("shard").collect()
    records = []
    for s in shards:
        data = open(s["path"], "rb").read()
        assert len(data) == s["records"] * 128
        records += [data[i : i + 128] for i in range(0, len(data), 128)]
    rows = ordered.orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows))) and [bytes(r["tokens"]) for r in rows] == records
    ids = np.frombuffer(b"".join(records), "<u2")
    assert (ids != 256).sum() == sum(len(t.encode()) for t in texts if t)


def test_training_tokens_are_read_from_written_shards(spark, tmp_path, monkeypatch):
    # a small made-up vocabulary: every byte is a token
    import base64

    (tmp_path / token_order.RANK_FILE).write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = spark.createDataFrame([("many words " * 400,)] * 20, "text string")
    rows = token_order.write_training_tokens(spark, docs, "").orderBy("slot").collect()
    assert [r["slot"] for r in rows] == list(range(len(rows))) and len(rows) >= 43
    for r in rows:
        with open(r["path"], "rb") as file:
            file.seek(r["position"] * 4096)
            assert file.read(4096) == r["tokens"]
    ids = np.frombuffer(b"".join(r["tokens"] for r in rows), "<u2")
    assert (ids != 256).sum() == 20 * 4400
    assert token_order.write_training_tokens(spark, docs.limit(0), "").count() == 0


def test_template_goes_and_articles_stay(spark):
    # made-up pages: one shared box, one shared article, text outside an article
    page = lambda i: (
        f"<html><head><title>t</title></head><body><div><p>Shop now</p><p>Only today</p></div><nav>menu {i}</nav>"
        f"<article><h1>A &amp; B {i}</h1><p>First  line<br>goes <b>on<p>Quoted everywhere.</article>"
        f"<div class='sidebar x'>side {i}</div><section id=comments><p>me too {i}</section><div>Own note {i}</div><script>var a='<p>';</script>"
    )
    rows = [(i, f"https://host.example/{i}", page(i)) for i in range(12)] + [(12, None, None), (13, "x", ""), (14, "http://other.example", page(14)), (15, "", "<p>a &lt; b<!-- no --> c")]
    got = {r["id"]: r["text"] for r in site_templates.extract_main_text(spark.createDataFrame(rows, "k long, u string, h string"), "h", "u", "k").collect()}
    assert got[3] == "A & B 3\n\nFirst line goes on\n\nQuoted everywhere.\n\nOwn note 3"
    assert got[14].startswith("Shop now\n\nOnly today\n\nA & B 14")
    assert (got[12], got[13], got[15]) == ("", "", "a < b c")


def test_copies_of_a_page_keep_their_text(spark):
    # made-up pages: one story under a dozen addresses, with and without an article element
    story = "<p>It rained.</p><p>The river rose.</p>"
    page = lambda i, body: f"<html><head><link href='?from={i}'></head><body>{body}</body></html>"
    rows = [(i, f"https://a.example/?from={i}", page(i, f"<div><article>{story}</article></div>")) for i in range(12)]
    rows += [(20 + i, f"https://b.example/?from={i}", page(i, f"<div>{story}</div>")) for i in range(12)]
    rows += [(40 + i, f"https://c.example/{i}", page(i, f"<div><main>{story}</main></div><p>Visit {i}</p>")) for i in range(12)]
    got = {r["id"]: r["text"] for r in site_templates.extract_main_text(spark.createDataFrame(rows, "k long, u string, h string"), "h", "u", "k").collect()}
    assert all(text == "It rained.\n\nThe river rose." + (f"\n\nVisit {i - 40}" if i >= 40 else "") for i, text in got.items())


def test_unmarked_boxes_of_a_small_host_go(spark):
    # made-up pages: three of one host share a menu and a box without a telling name
    box = "<nav><a>Home</a></nav><div><p>Open daily from nine</p></div>"
    page = lambda i, more="": f"<html><body>{box}<article><p>Story {i}</p><p>Same closing words</p></article>{more}</body></html>"
    rows = [(i, f"https://small.example/{i}", page(i, f"<p>Only here {i}</p>")) for i in range(3)]
    rows += [(9, "https://other.example/", page(9))]
    got = {r["id"]: r["text"] for r in site_templates.extract_main_text(spark.createDataFrame(rows, "k long, u string, h string"), "h", "u", "k").collect()}
    assert got == {i: f"Story {i}\n\nSame closing words\n\nOnly here {i}" for i in range(3)} | {9: "Open daily from nine\n\nStory 9\n\nSame closing words"}
    blocks, trees = site_templates.parse_page(page(1))
    assert blocks[0] is None and any(first == 0 and after == 1 for _, first, after in trees)  # the menu is counted too
