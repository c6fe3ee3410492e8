"""The jobs over whole tables, against plain Python on small made-up tables."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest
import xxhash

from fieldsheet.llm import language, mixing, phrase_index, quality, secret_scan, sharding, simhash, site_templates, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
ENGLISH = "the river and a house with this other thing of stone".split()
GERMAN = "der fluß und das haus mit einem schönen ding von stein".split()
PASSAGE = "seven grey herons waited near the broken lock until evening rain came down"
# The credentials are made up for the tests.
ODD = [
    None, "", " \n\t", "...!?", "word", "a\nb\nb\n", "same text here", "same text here", "Ünïcode ÄÖ 漢字 🙂 " * 30,
    f"He read: {PASSAGE.upper()}. Then he slept.", "é password = 'abcDEF123456' and AKIA" + "B2" * 8, "f0" * 20 + " tail",
]


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(21)
    prose = lambda words: " ".join(rng.choice(words) for _ in range(rng.randint(55, 140)))
    texts = [*ODD, *(prose(ENGLISH if i % 2 else GERMAN) for i in range(80))]
    lang = lambda i: None if i < len(ODD) else "de" if (i - len(ODD)) % 2 == 0 else "en"
    return [(i, t, lang(i), [None, "s0", "s1", "s2"][i % 4], None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, rows, tmp_path_factory):
    """A folder of tables, and one of the same tables without rows."""
    full, empty = (str(tmp_path_factory.mktemp(n)) for n in ("full", "empty"))
    toxic = [(i, 1, int(i % 6 == 0)) for i in range(len(ODD), len(rows), 2)]
    pages = [(1, "https://a.example/1", "<nav>Menu</nav><article><p>One &amp;  two<p>Three</article>"), (2, None, None)]
    made = {
        "documents": (rows, DOCS),
        "benchmark": ([("b2", PASSAGE), ("b10", "then he slept"), ("b3", None), ("b4", "")], "item_id string, text string"),
        "labels": (toxic, "doc_id long, quality int, toxic int"),
        "pages": (pages, "page_id long, url string, html string"),
    }
    for name, (data, schema) in made.items():
        df = spark.createDataFrame(data, schema)
        df.write.parquet(f"{full}/{name}.parquet")
        df.limit(0).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def _by_id(df, key="doc_id"):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r.asDict() for r in found}


def test_benchmark_leaks(spark, tables, rows):
    got = _by_id(phrase_index.benchmark_leaks(spark, tables[0]))
    digest = lambda items: sha256(",".join(items).encode()).hexdigest()
    for i, text, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        n = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))
        items = ["b10", "b2"] if i == 9 else []
        hit = len(PASSAGE.split()) + 3 if items else 0
        assert got[i] == {
            "doc_id": i, "n_words": n, "n_hit": hit, "n_items": len(items), "items_sha256": digest(items), "contaminated": bool(items)
        }


def test_documents_in_shards(spark, tables, rows):
    got = _by_id(sharding.documents_in_shards(spark, tables[0]))
    for i, text, *_ in rows:
        body = (text or "").encode()
        assert (got[i]["size"], got[i]["text_crc32"]) == (len(body) + 8, zlib.crc32(body))
        assert (got[i]["law"], got[i]["grown_shard"]) == ("rows", None)
    held = Counter(r["shard"] for r in got.values())
    assert set(held) == set(range(24)) and max(held.values()) - min(held.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in got.values()) == [(s, k) for s in range(24) for k in range(held[s])]


def test_document_quality(spark, tables, rows):
    got = _by_id(quality.document_quality(spark, tables[0]))
    for i, text, *_ in rows:
        words = _words(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        again = len({at + j for at, run in enumerate(runs) if often[run] > 1 for j in range(3)})
        failed = len(words) < 50 or 100 * again > 50 * len(words)
        assert (got[i]["n_words"], got[i]["n_repeat_words"], got[i]["base_failed"]) == (len(words), again, failed)
        assert not (failed and got[i]["kept"])


def test_predicted_languages(spark, tables, rows):
    got = _by_id(language.predict_languages(spark, tables[0]))
    for i, text, lang, *_ in rows:
        assert got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= got[i]["score"] <= 1
        if lang:
            assert got[i]["lang_pred"] == lang
        if not re.search(r"[^\W\d_]", text or ""):
            assert got[i]["lang_pred"] == "und"


def test_toxicity_scores(spark, tables, rows):
    got = _by_id(toxicity.score_documents(spark, tables[0]))
    assert len(got) == len(rows)
    for i, r in got.items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_mixed_documents(spark, tables, rows):
    got = _by_id(mixing.mixed_documents(spark, tables[0]))
    sizes = {i: len(_words(text)) for i, text, *_ in rows}
    of_source = Counter()
    for i, _, _, source, _ in rows:
        of_source[source] += sizes[i]
    names = ["s0", "s1", "s2", None]
    targets = mixing.share_targets([of_source[s] for s in names], [3, 1, 2, 3], 1.5 * sum(sizes.values()), 2)
    assert sum(targets) == pytest.approx(1.5 * sum(sizes.values()))
    for i, _, _, source, _ in rows:
        assert (got[i]["size"], got[i]["source_size"]) == (sizes[i], of_source[source])
        assert got[i]["target"] == pytest.approx(targets[names.index(source)]) and got[i]["taken"] <= 2 * sizes[i]
    again = _by_id(mixing.mixed_documents(spark, tables[0]))
    assert again == got


def test_document_secrets(spark, tables, rows):
    got = _by_id(secret_scan.document_secrets(spark, tables[0]))
    forms = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    for i, text, *_ in rows:
        spans = [(m.start(), k, m.end()) for k, (_, p, g, n) in enumerate(forms) for m in re.finditer(p, text or "") if len(m[g]) >= n]
        listed = ",".join(f"{forms[k][0]}:{a}:{b}" for a, k, b in sorted(spans))
        assert got[i]["base_sha256"] == sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(got[i]["spans"].split(","))
        assert [got[i][f"n_{name}"] for name, *_ in forms] == [sum(k == j for _, k, _ in spans) for j in range(3)]


def _fingerprint(text):
    words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, tables, rows):
    got = _by_id(simhash.near_duplicates(spark, tables[0]))
    prints = {i: _fingerprint(text) for i, text, *_ in rows}
    root = dict.fromkeys(prints)
    for i in prints:
        if root[i] is None:  # ids ascend, so the first member is the smallest
            waiting, root[i] = [i], i
            while waiting:
                a = waiting.pop()
                near = [b for b in prints if root[b] is None and (prints[a] ^ prints[b]).bit_count() <= 2]
                root.update(dict.fromkeys(near, i))
                waiting += near
    assert got == {i: {"doc_id": i, "fingerprint": f"{prints[i]:016x}", "component_id": root[i]} for i in prints}


def test_long_texts_have_the_same_fingerprint_in_blocks(monkeypatch):
    text = " ".join(random.Random(3).choices(ENGLISH, k=500))
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.simhash(text, 3) % (1 << 64) == _fingerprint(text)


def test_page_texts(spark, tables):
    got = _by_id(site_templates.page_texts(spark, tables[0]), "page_id")
    assert got[1] == {"page_id": 1, "url": "https://a.example/1", "text": "One & two\n\nThree", "n_chars": 16}
    assert got[2] == {"page_id": 2, "url": None, "text": "", "n_chars": 0}


JOBS = [
    phrase_index.benchmark_leaks, sharding.documents_in_shards, quality.document_quality, language.predict_languages, toxicity.score_documents,
    mixing.mixed_documents, secret_scan.document_secrets, simhash.near_duplicates, site_templates.page_texts,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, tables, job):
    assert job(spark, tables[1]).columns == job(spark, tables[0]).columns and job(spark, tables[1]).count() == 0


def test_filters_judge_texts_apart_without_ids_of_their_own(spark, tables, rows):
    plain = [r[1] for r in rows[-6:]]
    data = [(None, plain[0], "en", "s0", 1), (None, f"so {PASSAGE}", "en", "s0", 1), (5, plain[1], "en", None, 1), (5, PASSAGE, "en", None, 1)]
    docs = spark.createDataFrame(data, DOCS)
    kept = phrase_index.drop_leaked(spark, docs, tables[0])
    assert kept.columns == docs.columns and sorted(r["text"] for r in kept.collect()) == sorted(plain[:2])
    many = spark.createDataFrame([(None, t, "en", "s0", 1) for t in plain], DOCS)
    mixed = mixing.repeat_to_targets(spark, many, tables[0])
    taken = Counter(r["text"] for r in mixed.collect())
    assert mixed.columns == docs.columns and set(taken) == set(plain) and set(taken.values()) == {1, 2}


def test_identified_languages_stay(spark, tables, rows):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    kept = language.keep_identified(spark, docs, tables[0])
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns and set(range(len(ODD), len(rows))) <= ids and not ids & {0, 1, 2, 3}
