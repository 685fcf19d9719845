"""Corpus operators against brute-force versions on small made-up texts, odd rows included."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from listinglens.llm import ngram_jaccard, queries, substring_dedup
from listinglens.llm.components import connected_components
from listinglens.llm.decontamination import find_contained
from listinglens.llm.importance import resample
from listinglens.llm.mixing import mix_sources
from listinglens.llm.ngram_jaccard import group_similar
from listinglens.llm.quality_rules import apply_rules
from listinglens.llm.url_reputation import host_of, host_reputation, judge_urls
from listinglens.llm.word_arrays import word_arrays

SCHEMA = "doc_id bigint, text string, source string, size int, row string, token string"


def word_list(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(start, n):
    return " ".join(f"w{start + i}" for i in range(n))


def texts():
    """Made-up texts: copies, near copies, shared passages, repeats inside a text, blanks, NULL and a long text."""
    base, passage = sentence(0, 120), sentence(5000, 60)
    return [
        base, base, base.replace("w7 ", "other "), base.replace("w60", "changed").upper(), None, "", " \t\n ", "short text", "SHORT text",
        sentence(300, 80) + "\n" + passage, passage + " " + sentence(400, 90), "again " * 90, sentence(600, 40) + " " + sentence(600, 40),
        "é ü " + sentence(0, 119), sentence(9000, 30000), "a|b # $ " * 30, "\x0bfour\x0cwords\rare here", sentence(0, 20),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", 1, "x", "y") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("strings", [20_000, 2])
def test_repeated_passages_go_everywhere(docs, monkeypatch, strings):
    monkeypatch.setattr(substring_dedup, "BUCKET_STRINGS", strings)
    words = [word_list(text) for text in texts()]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    for row in substring_dedup.remove_repeats(docs).collect():
        w = words[row["doc_id"]]
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        assert tuple(row["dedup"]) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in word_list(text)]
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_copies_share_a_component(docs):
    sets = [shingles(text) for text in texts()]
    component = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in group_similar(docs).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(sets))}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_items_are_found_inside_longer_texts(spark, docs):
    items = [(0, sentence(5010, 30)), (1, sentence(70000, 30)), (2, None), (3, ""), (4, "short text"), (5, sentence(410, 20) + " " + sentence(80000, 2))]
    expected = {
        (d, i)
        for d, text in enumerate(texts())
        for i, item in items
        if shingles(item) and 100 * len(shingles(item) & shingles(text)) >= 75 * len(shingles(item))
    }
    found = find_contained(spark.createDataFrame(items, "item_id bigint, text string"), docs)
    assert {(row["doc_id"], row["item_id"]) for row in found.collect()} == expected


def test_items_of_a_few_words_are_found_inside_longer_texts(spark):
    texts = ["One two three four five six seven", "two THREE", "three two", "seven", None, "five  six\nseven eight"]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "doc_id bigint, text string")
    items = spark.createDataFrame([(0, "Two three"), (1, "seven"), (2, "five six seven eight"), (3, "even")], "item_id bigint, text string")
    found = {tuple(row) for row in find_contained(items, docs).collect()}
    assert found == {(d, i, 1, 1) for d, i in [(0, 0), (0, 1), (1, 0), (3, 1), (5, 1), (5, 2), (6, 0), (6, 1)]}
    whole = {(row["doc_id"], row["item_id"]) for row in find_contained(items, docs, short_inside=False).collect()}
    assert whole == {(1, 0), (3, 1), (5, 2)}


def test_quality_counts(docs):
    for row in apply_rules(docs).collect():
        w, q = word_list(row["text"]), row["quality"]
        triples = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {k for i, t in enumerate(zip(w, w[1:], w[2:], strict=False)) if triples[t] > 1 for k in range(i, i + 3)}
        assert (q["n_words"], q["word_chars"], q["n_repeat_words"]) == (len(w), sum(map(len, w)), len(covered))
        assert q["n_symbols"] == len(re.findall(r"[#*$%&|<>]", row["text"] or ""))
        assert len(w) >= 50 or not q["kept"]


def test_filter_on_the_verdict_measures_each_text_once(docs):
    plan = apply_rules(docs).where("quality.kept").select("doc_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("xxhash64") == 1


def test_mix_meets_targets_and_is_repeatable(docs):
    size = F.size(F.split(F.coalesce("text", F.lit("")), " "))
    first, second = (sorted(map(tuple, mix_sources(docs, size).collect()), key=repr) for _ in range(2))
    assert first == second and len(first) == len(texts())
    by_source = {}
    for _, source, words, _, target, taken in first:
        assert 0 <= taken <= 3 * words
        by_source.setdefault(source, [target, 0])[1] += taken
    assert all(abs(target - taken) <= 16 for target, taken in by_source.values())


def test_rules_come_before_reputation(spark):
    urls = ["http://a.NET/en/", "http://x.example.net/en/1", "https://example.com/de/?q", "http://z.org/fr/", "http://z.net", None, "no host", "http://bad.io/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = spark.createDataFrame([("bad.io", True)] * 60 + [("good.com", False)] * 200 + [(None, True)], "host string, is_bad boolean")
    judged = {row["page_id"]: row["judged"] for row in judge_urls(pages, host_reputation(outcomes)).collect()}
    assert [judged[i]["rule"] for i in range(8)] == ["net/", "example.net/en/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [judged[i]["verdict"] for i in range(8)] == ["block", "allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert (judged[4]["host"], judged[4]["path"], judged[5]["host"]) == ("z.net", "", "")


def test_hosts_without_labels_inherit_the_reputation_above_them(spark):
    shares = {"a.bad.io": 1, "b.bad.io": 1, "c.bad.io": 1, "fine.io": 0, "good.io": 0, "x.bad.zz": 1, "y.worse.zz": 1, "good.com": 0, "fine.com": 0}
    outcomes = spark.createDataFrame([(host, bool(bad)) for host, bad in shares.items() for _ in range(400)], "host string, is_bad boolean")
    urls = {"http://new.bad.io/": "block", "http://new.io/": "allow", "http://new.zz/": "block", "http://new.com/": "allow", "http://new.xy/": "allow"}
    pages = spark.createDataFrame([(url,) for url in [*urls, *urls]], "url string")
    judged = judge_urls(pages, host_reputation(outcomes, z=1.0)).collect()
    assert len(judged) == 2 * len(urls) and {row["url"]: row["judged"]["verdict"] for row in judged} == urls
    assert all(row["judged"]["bad_share"] is not None for row in judged)


def test_sampling_prefers_texts_like_the_good_ones(spark):
    rows = [(i, " ".join(f"good{(i * k) % 50}" for k in range(60)) if i < 80 else "junk " * 60) for i in range(100)] + [(100, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = {row["doc_id"] for row in resample(docs, spark.createDataFrame([(i,) for i in range(40)], "doc_id bigint"), share=0.8).collect()}
    assert len(kept & set(range(80))) >= 78 and not kept & set(range(80, 100))


@pytest.mark.parametrize("n_good", [10, 30])
def test_the_sample_is_as_large_as_the_labelled_good_share(spark, scratch, n_good):
    docs = [(i, " ".join(f"{'good' if i % 40 < n_good else 'bad'}{(i * k) % 50}" for k in range(60))) for i in range(200)]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < n_good or i == 39), int(i == 39)) for i in range(40)]
    spark.createDataFrame([*labels, labels[-1]], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {row["doc_id"] for row in queries.sample_good_documents(spark, scratch).collect()}
    assert abs(len(kept) - 200 * n_good / 40) <= 1 and sum(i % 40 < n_good for i in kept) >= 0.95 * len(kept)


def test_empty_tables_give_empty_results(spark, empty):
    good = spark.createDataFrame([], "doc_id bigint")
    items = spark.createDataFrame([(0, "x")], "item_id bigint, text string")
    pages = spark.createDataFrame([], "page_id bigint, url string")
    reputation = host_reputation(pages.select(host_of(F.col("url")).alias("host"), F.lit(True).alias("is_bad")))
    results = [
        substring_dedup.remove_repeats(empty), group_similar(empty), find_contained(items, empty), apply_rules(empty),
        mix_sources(empty, F.lit(1)), judge_urls(pages, reputation), resample(empty, good),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up copies of one text, each with a few words changed; some differ too much to be linked.
    rng, base, compared = random.Random(4), [f"b{i}" for i in range(120)], []
    rows = []
    for i in range(400):
        changed = set(rng.sample(range(120), rng.choice([1, 1, 2, 2, 3, 6, 8])))
        rows.append((i, " ".join(f"c{i}x{k}" if k in changed else word for k, word in enumerate(base))))
    stage = ngram_jaccard.StagingArea.stage

    def counted(area, df, name):
        table = stage(area, df, name)
        if name == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(ngram_jaccard.StagingArea, "stage", counted)
    got = {r["doc_id"]: r["component_id"] for r in group_similar(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()}
    sets = [{tuple(text.split()[k : k + 5]) for k in range(116)} for _, text in rows]
    least = list(range(400))
    for i, j in itertools.combinations(range(400), 2):
        if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = sorted((least[i], least[j]))
            least = [a if x == b else x for x in least]
    assert got == dict(enumerate(least))
    assert sum(compared) < 10 * len(rows)


def test_long_texts_that_share_only_phrases_are_not_compared(spark, monkeypatch):
    """Each pair of these made-up texts has one phrase in common, so some pairs share a prefix token, but none enough of them."""
    n, rng = 36, random.Random(5)
    phrases = {pair: " ".join(f"p{pair[0]}x{pair[1]}n{k}" for k in range(5)) for pair in itertools.combinations(range(n), 2)}
    rows = []
    for i in range(n):
        parts = [phrase for pair, phrase in phrases.items() if i in pair] + [f"d{i}w{k} d{i}v{k} d{i}u{k}" for k in range(500)]
        rng.shuffle(parts)
        rows.append((i, " ".join(parts)))
    tried, stage = [], ngram_jaccard.StagingArea.stage

    def spy(area, df, name):
        table = stage(area, df, name)
        tried.extend([table.count()] if name == "tried" else [])
        return table

    monkeypatch.setattr(ngram_jaccard.StagingArea, "stage", spy)
    got = group_similar(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i for i in range(n)}
    assert tried[0] > 0 and tried[-1] == 0


def peak_mb(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_bitmaps_of_many_short_texts_take_little_memory():
    sets = ngram_jaccard.ShingleSets(word_arrays(pa.array([sentence(i, 8) for i in range(10_000)])), 5)
    assert peak_mb(lambda: sets.bitmaps(np.full(10_000, 2048))) < 60


def test_strings_of_a_minimiser_stay_together():
    strings = pa.table({"minimiser": [5, 1, 5, 2, 1, 5, 9], "row": range(7)})
    parts = [part.column("minimiser").to_pylist() for part in substring_dedup.by_minimiser(strings, 2)]
    assert parts == [[1, 1], [2, 5, 5, 5], [9]]
