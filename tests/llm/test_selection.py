"""Operators that score, judge or group texts, against brute force on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fieldsheet.llm import language, phrase_index, quality, secret_scan, simhash, toxicity

ODD_TEXTS = [None, "", " \n\t", "...!?", "word", "word " * 3000, "Ünïcode ÄÖ 漢字 🙂", "a\nb\nb\n", "same text here", "same text here"]
DOCS = "doc_id long, text string, lang string, source string, n_chars int, shard string"


def _docs(spark, texts, langs=None):
    """Rows with an extra column whose name an operator also uses."""
    rows = [(i, t, (langs or {}).get(i), None if i % 5 == 0 else f"s{i % 3}", None, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def _prose(words, n, rng):
    return " ".join(rng.choice(words) for _ in range(n))


def test_language_of_texts_and_of_spans(spark):
    rng = random.Random(1)
    english, german = "the house and river with this other thing".split(), "der fluß und das haus mit einem schönen ding".split()
    texts = [_prose(english if i % 2 else german, 60, rng) for i in range(40)]
    langs = {i: "en" if i % 2 else "de" for i in range(40)}
    model = language.train_language_model(_docs(spark, texts, langs), "text", "lang", "doc_id")
    mixed = _prose(english, 30, rng) + ". " + _prose(german, 20, rng)
    found = _docs(spark, [mixed, "привет мир", *ODD_TEXTS]).select("doc_id", language.identify(model, "text").alias("f")).orderBy("doc_id").collect()
    first = found[0]["f"]
    assert first["lang_pred"] == "en" and 0.4 < first["score"] < 0.8
    assert [s["lang"] for s in first["spans"]] == ["en", "de"]
    assert abs(first["spans"][1]["start"] - mixed.index(". ") - 2) < 12
    assert found[1]["f"]["score"] == 0.0  # no learned language is written in this script
    assert [r["f"]["lang_pred"] for r in found[2:6]] == ["und"] * 4
    empty = language.train_language_model(_docs(spark, ["x"]).limit(0), "text", "lang", "doc_id")
    assert language.label_texts(empty, ["text", None])["lang_pred"].tolist() == ["und", "und"]


def test_toxicity_from_positive_and_unlabelled_texts():
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(40)]
    make = lambda toxic: set(rng.sample(plain, 10)) | ({"slur"} if toxic else set())
    unlabelled = [make(i % 10 == 0) for i in range(1000)]  # a tenth of them is toxic, unmarked
    model = toxicity.fit_positive_unlabelled([make(True) for _ in range(100)], unlabelled, prior=0.1)
    assert model.weights["slur"] > 2 and max(abs(model.weights[w]) for w in plain) < model.weights["slur"] / 2
    assert toxicity.fit_positive_unlabelled([], unlabelled, 0.1).weights == {}


def test_toxicity_scores_odd_texts(spark):
    model = toxicity.ToxicityModel({"slur": 5.0}, -2.0)
    scores = [r[0] for r in _docs(spark, ["A SLUR.", *ODD_TEXTS]).orderBy("doc_id").select(toxicity.toxicity(model, "text")).collect()]
    assert scores[0] > 0.9 and all(s == pytest.approx(0.1192, abs=1e-3) for s in scores[1:])


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not (m >> i & 1 or m >> j & 1) for m in masks) for i in range(64) for j in range(64))


@pytest.mark.parametrize("crowd", [5, 300])
def test_links_join_exactly_the_fingerprints_within_two_bits(spark, crowd):
    """With and without buckets that are too large for comparison in pairs."""
    rng = random.Random(crowd)
    base = rng.getrandbits(64)
    flip = lambda f, n: f ^ sum(1 << i for i in rng.sample(range(64), n))
    prints = sorted({simhash._signed(flip(base, rng.choice([0, 1, 2, 3, 5]))) for _ in range(crowd)} | {simhash._signed(rng.getrandbits(64)) for _ in range(50)})
    from fieldsheet.llm.components import connected_components

    links = simhash.fingerprint_links(spark.createDataFrame([(f,) for f in prints], "f long"), 2)
    got = {r["node"]: r["component"] for r in connected_components(links, "a", "b").collect()}
    root = {f: f for f in prints}
    find = lambda f: f if root[f] == f else find(root[f])
    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    assert all(got.get(f, f) == find(f) for f in prints)


def test_near_duplicate_groups_of_odd_texts(spark):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_groups(_docs(spark, ODD_TEXTS), "text", "doc_id").collect()}
    assert [found[i]["component_id"] for i in (0, 1, 2)] == [0, 0, 0] and found[0]["fingerprint"] == 0
    assert found[8]["component_id"] == found[9]["component_id"] == 8
    twice = _docs(spark, ODD_TEXTS).union(_docs(spark, ODD_TEXTS))
    kept = simhash.keep_first_copies(spark, twice, "")
    assert kept.columns == twice.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})
    assert simhash.near_duplicate_groups(twice.limit(0), "text", "doc_id").count() == 0


def test_distinct_texts_stay_without_an_id_of_their_own(spark):
    texts = ["rain fell on the old town all day", "a ship left port with grain and salt", "nobody answered the letter from the north"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[1]), (7, texts[2]), (7, texts[2])]
    kept = simhash.keep_first_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_leaked_words_match_brute_force(spark):
    rng = random.Random(3)
    words = ["the", "of", "rare", "x1", "Öl", "öl", "b", "c"]
    items = [_prose(words, n, rng) for n in (3, 4, 12, 15)] + ["", None]
    texts = [_prose(words, 30, rng) + " " + (items[i % 4] or "") for i in range(20)] + ODD_TEXTS
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r["doc"]: r for r in phrase_index.leaked_words(_docs(spark, texts), bench, "text", "doc_id", "text", "item_id").collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    for i, text in enumerate(texts):
        own, hit, named = split(text), set(), set()
        for n, item in enumerate(items):
            w = split(item)
            for at in range(max(1, len(w) - 9) if w else 0):
                run = w[at : at + 10]
                for s in range(len(own) - len(run) + 1):
                    if own[s : s + len(run)] == run:
                        hit |= set(range(s, s + len(run)))
                        named.add(str(n))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(own), len(hit), sorted(named))


def test_phrases_with_slack_allow_displaced_words(spark):
    docs = _docs(spark, ["one two filler three", "one two three", "three two one"])
    phrases = spark.createDataFrame([(0, ["one", "two", "three"])], "phrase long, words array<string>")
    terms = phrase_index.number_terms(phrases, "words")
    index = phrase_index.build_index(docs, "text", "doc_id", terms)
    number = {r["word"]: r["term"] for r in terms.collect()}
    numbered = spark.createDataFrame([(0, [number[w] for w in ("one", "two", "three")])], "phrase long, terms array<long>")
    assert {r["doc"] for r in phrase_index.find_phrases(index, numbered).collect()} == {1}
    assert {r["doc"] for r in phrase_index.find_phrases(index, numbered, slack=1).collect()} == {0, 1}


def test_quality_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = ODD_TEXTS + [_prose(["the", "of", "##", "A1", "né"], n, rng) for n in (40, 60, 300)] + ["line one\nline one\n \nx"]
    rows = quality.judge_quality(_docs(spark, texts), "text", "doc_id", "lang").collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        again = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r["n_dup_lines"], r["n_repeat_words"]) == (len(lines) - len(set(lines)), len(again))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_every_language_has_common_words_of_its_own(spark):
    rng = random.Random(9)
    fresh = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(4, 9)))
    latin, cyrillic = "abcdefghiklmnoprstuw", "абвгдежзиклмнопрст"
    text = lambda usual, letters: " ".join(rng.choice(usual) if i % 2 and usual else fresh(letters) for i in range(160))
    english, russian = "the of and to in is".split(), "и в не на что он".split()
    texts = [text(english, latin) if i % 2 else text(russian, cyrillic) for i in range(80)] + [text([], latin), text([], cyrillic)]
    docs = _docs(spark, texts, {i: "en" if i % 2 else "ru" for i in range(80)})
    assert set(quality.learn_common_words(docs, "text", "lang", 6)) == {*english, *russian}
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(docs, "text", "doc_id", "lang", common_words=6).collect()}
    assert all(kept[i] for i in range(80)) and not kept[80] and not kept[81]
    alone = quality.judge_quality(docs.withColumn("lang", F.lit(None).cast("string")), "text", "doc_id", "lang")
    assert alone.where("kept").count() == len(texts)


def test_secrets_by_pattern_and_by_character_statistics(spark):
    # All credentials here are made up for the test.
    rng = random.Random(5)
    draw = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(n))
    known = [f"some ordinary sentences about rivers, with configuration and documentation; token = '{draw(40)}' é" for _ in range(200)]
    other = f"ünder the key {draw(12)}7{draw(20)} stands"
    docs = _docs(spark, [*known, other, "password: short, PASSWD=longenough1", "AKIA" + "A1" * 8, "f" * 32 + " " + "0" * 31, *ODD_TEXTS])
    model = secret_scan.train_random_string_model(docs, "text", "doc_id")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in secret_scan.find_secrets(docs, "text", model).collect()}
    assert all(found[i] == [("assign", t.index("token"), t.index("' é"))] for i, t in enumerate(known))
    assert found[200] == [("random", 14, 47)]
    assert found[201] == [("assign", 17, 35)]
    assert found[202] == [("access", 0, 20)] and found[203] == [("hex", 0, 32)]
    assert all(found[i] == [] for i in range(204, 204 + len(ODD_TEXTS)))


def test_dated_names_are_ordinary_and_random_letters_are_not(spark):
    # All credentials and names here are made up for the test.
    rng = random.Random(8)
    draw = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = "yesterday government information different important everything considered understand something development IMPORTANT INFORMATION DOCUMENTS".split()
    texts = [f"{_prose(words, 20, rng)} token={draw(letters + '0123456789', 40)}" for _ in range(200)]
    names = ["IMG_20240131_154500_HDR", "order-number-20240131-77812", "meeting-notes-2024-01-31"]
    keys = ["qXvZkJwTgBzRfHxLpQcVnKdW", "ZxQjWvKbGtXqPzLfRhJcVmYk"]
    model = secret_scan.train_random_string_model(_docs(spark, texts), "text", "doc_id")
    found = secret_scan.find_secrets(_docs(spark, names + keys), "text", model).orderBy("doc_id").collect()
    assert [[s["kind"] for s in r["secrets"]] for r in found] == [[]] * len(names) + [["random"]] * len(keys)


def test_shared_stems_tell_toxic_words_in_new_endings():
    # invented words; "grumb" stands for an insult that is inflected
    rng = random.Random(6)
    plain = [a + b + c for a in ("lor", "tim", "sed", "pal") for b in "aeio" for c in ("va", "no", "sk")]
    ending = lambda: "".join(rng.choice("abcdefghiklmnoprstuv") for _ in range(3))
    insult = lambda: f"{_prose(plain, 8, rng)} grumb{ending()} grumb{ending()}"
    unlabelled = [insult() if i % 10 == 0 else _prose(plain, 8, rng) for i in range(400)]  # a tenth of them is toxic, unmarked
    sides = [[toxicity.text_features(t) for t in texts] for texts in ([insult() for _ in range(40)], unlabelled)]
    model = toxicity.fit_positive_unlabelled(*sides, 0.1)
    margin = lambda text: model.bias + sum(model.weights.get(w, 0.0) for w in toxicity.text_features(text))
    ordinary = _prose(plain, 8, rng)
    assert margin(f"{ordinary} grumbix grumbex") > 0 > margin(f"{ordinary} grumbix")
    assert toxicity.text_features(None) == toxicity.text_features("") == set()
