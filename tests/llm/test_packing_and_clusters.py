"""Packing, clustering and source comparison against plain versions, on small made-up rows."""

from __future__ import annotations

import bisect
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from listinglens.llm import source_divergence
from listinglens.llm.best_fit import TokenIds, pack_documents, plan_packing
from listinglens.llm.centroids import Move, approach, cluster_vectors, reassign, squared_distances
from listinglens.llm.perfect_hash import PerfectHash, padded
from listinglens.llm.word_arrays import hash_spans

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Packing


def best_fit_decreasing(lengths, length):
    """Number of sequences when each piece is placed by itself."""
    rooms, n = [], 0
    for size in sorted(lengths, reverse=True):
        i = bisect.bisect_left(rooms, size)
        room, n = (rooms.pop(i), n) if i < len(rooms) else (length, n + 1)
        bisect.insort(rooms, room - size)
    return n


@pytest.mark.parametrize("length", [1, 7, 16, 50, 2048])
def test_the_plan_packs_as_well_as_piece_by_piece(length):
    rng = random.Random(length)
    for _ in range(40):
        lengths = [rng.choice([rng.randint(1, length), length // 3 + 1]) for _ in range(rng.randint(0, 400))]
        counts, sequences = Counter(lengths), defaultdict(list)
        plan = plan_packing(counts, length)
        for size, n in counts.items():
            for sequence, offset in zip(*plan.places(np.full(n, size), np.arange(n)), strict=True):
                sequences[sequence].append((offset, size))
        assert len(sequences) == best_fit_decreasing(lengths, length)
        for held in sequences.values():
            ends = np.cumsum([size for _, size in sorted(held)])
            assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]]
            assert ends[-1] <= length


def test_word_by_word_ids_are_those_of_the_whole_text():
    # Random strings of odd characters, made up for the test.
    tokenizer, rng = Tokenizer.from_file(TOKENIZER_FILE), random.Random(1)
    encoder, parts = TokenIds(tokenizer), [*" \n\t\x0b\x1c\x85\xa0　​abcΣσÉéKİ'0123.,!中文\x00", "<|endoftext|>", "'s", "ing"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        assert np.frombuffer(encoder.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_of_every_document_is_packed_once(spark):
    texts = ["one two three", None, "", "word " * 130, "the end <|endoftext|> of it", "one two three", "x " * 50, "a b c d e f g"] * 5
    docs = spark.createDataFrame([(i, text, 7, "x") for i, text in enumerate(texts)], "doc_id int, text string, length int, ids string").repartition(5)
    rows = pack_documents(docs, TOKENIZER_FILE, length=50, end_id=9).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["length"], row["ids_crc32"]) == (len(ids), zlib.crc32(row["ids"]))
        documents[row["doc_id"]].append((row["piece"], row["start"], ids))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        assert sorted(documents[i]) == [(k, 50 * k, ids[50 * k : 50 * k + 50]) for k in range(-(-len(ids) // 50))]
    for held in sequences.values():
        ends = np.cumsum([size for _, size in sorted(held)])
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]]
        assert ends[-1] <= 50
    assert len(sequences) == best_fit_decreasing([row["length"] for row in rows], 50)
    assert pack_documents(docs.limit(0), TOKENIZER_FILE).count() == 0


# Clustering


def test_no_point_of_a_sphere_comes_nearer_than_the_bound():
    rng = np.random.default_rng(1)
    for _ in range(500):
        center, old, new = rng.normal(size=(3, rng.integers(2, 5)))
        new, radius = old + (new - old) * rng.random(), 2 * rng.random()
        points = rng.normal(size=(1000, len(center)))
        points = center + points / np.linalg.norm(points, axis=1)[:, None] * radius * rng.random((1000, 1)) ** 0.2
        gain = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        assert gain.max() <= approach(center, radius, old, new) + 1e-9 <= np.linalg.norm(new - old) + 2e-9


def test_bounds_spare_most_comparisons():
    rng = np.random.default_rng(2)
    old = rng.integers(-1000, 1000, (5, 8))
    vectors = np.concatenate([c + rng.integers(-50, 50, (200, 8)) for c in old])
    cluster, upper, lower = np.zeros(1000, int), np.full(1000, np.inf), np.zeros(1000)
    nothing = Move(old, np.zeros(5), np.zeros(5))
    assert reassign(vectors, cluster, upper, lower, nothing) == 1000
    radii = np.array([upper[cluster == i].max(initial=0) for i in range(5)])
    new = old + rng.integers(-20, 20, old.shape)
    assert reassign(vectors, cluster, upper, lower, Move.between(old, new, radii)) < 100
    assert (cluster == squared_distances(vectors, new).argmin(axis=1)).all()


def plain_clusters(rows, k, rounds):
    """Clusters of ``rows`` (id, vector) when every vector is compared with all centroids in every round."""
    usable = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v and len(v) == 4 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(usable, key=lambda row: hashlib.sha256(f"3:{row[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]
    for turn in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in usable]
        if turn < rounds:
            for n in range(len(centroids)):
                if held := [v for (_, v), (_, m) in zip(usable, near, strict=True) if m == n]:
                    centroids[n] = [sum(column) // len(held) for column in zip(*held, strict=True)]
    inertia = Counter()
    for distance, n in near:
        inertia[n] += distance
    return sorted((i, n, d, inertia[n], inertia.total(), centroids[n]) for (i, _), (d, n) in zip(usable, near, strict=True))


@pytest.mark.parametrize(("k", "n"), [(1, 40), (6, 300), (8, 5)])
def test_clusters_equal_plain_rounds(spark, k, n):
    rng = random.Random(k)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(4)]) for i in range(n)] + [(1000 + i, [0.5] * 4) for i in range(3)]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [1.0, None, 1.0, 1.0]), (2004, [float("nan")] * 4), (2005, [float("inf")] * 4)]
    table = spark.createDataFrame([(*row, "x", 1) for row in rows + odd], "vec_id bigint, embedding array<double>, cluster string, key int").repartition(3)
    got = cluster_vectors(table, k=k, rounds=4, components=4).collect()
    assert sorted((*row[:5], row["centroid"]) for row in got) == plain_clusters(rows + odd, k, 4)
    assert cluster_vectors(table.limit(0)).collect() == []


# Comparison of sources


def test_perfect_hash_finds_its_keys_and_no_others():
    rng = random.Random(3)
    for n in (1, 2, 3, 500, 5000):
        keys = list({bytes(rng.choices(b"abcdefgh\xc3\xa9", k=rng.randint(1, 24))) for _ in range(n)})
        table, asked = PerfectHash.build(keys), [*keys, *(key + b"x" for key in keys), *(key[:-1] + b"Z" for key in keys)]
        lengths = np.array([len(key) for key in asked])
        data, starts = padded(b"".join(asked)), np.cumsum(lengths) - lengths
        slots = table.find(data, starts, lengths, hash_spans(data, starts, lengths))
        assert [slot >= 0 for slot in slots] == [key in set(keys) for key in asked]
        assert sorted(slots[: len(keys)]) == list(range(len(keys)))
        assert [table.keys()[slot] for slot in slots[: len(keys)]] == keys


def plain_comparison(rows, least_docs, top):
    documents, uses = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda c: c.group().lower(), term) for term in terms]
        documents[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    out = []
    for lang in {lang for lang, _ in uses}:
        kept = [term for term, n in documents[lang].items() if n >= least_docs]
        counts = {source: uses[of, source] for of, source in uses if of == lang}
        counts_of_lang = sum(counts.values(), Counter())

        def proportions(n, kept=kept):
            return {term: 1 + 10**9 * (n[term] + 2) // (sum(n[t] for t in kept) + 2 * len(kept)) for term in kept}

        q, by_source = proportions(counts_of_lang), {source: proportions(n) for source, n in counts.items()}
        for source, p in by_source.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // (p[t] + o[t]) for t in kept), other) for other, o in by_source.items() if other != source]
            marks = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t) for t in kept if counts[source][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_source_comparison_equals_plain_counts(spark, monkeypatch, small):
    if small:  # several shards, several passes and several blocks
        for name, value in (("SHARD_TERMS", 8), ("BROADCAST_BYTES", 400), ("BLOCK", 4), ("HELD_TERMS", 20), ("HELD_SLOTS", 16)):
            monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(5)
    words = ["The", "the", "été", "naïve", "日本", "x1y", "don't", *(f"{a}{b}" for a in "abcdef" for b in "uvwxyz")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["web", "", None, "books"]), " ".join(rng.choices(words, k=rng.randint(0, 30)))) for _ in range(120)]
    rows += [("fr", "web", None), ("fr", "news", "12 34"), ("it", "web", "solo"), *[("en", "web", "the same row")] * 3]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, source string, text string, n int, term string").repartition(4)
    got = source_divergence.compare_sources(docs, least_docs=5, top=4).collect()
    assert sorted(map(tuple, got)) == plain_comparison(rows, 5, 4)
    assert source_divergence.compare_sources(docs.limit(0)).collect() == []
