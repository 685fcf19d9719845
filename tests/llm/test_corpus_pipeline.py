"""Stages of the corpus pipeline in sequence, on small made-up texts."""

from __future__ import annotations

import corpus_pipeline


def test_a_repeated_row_stays_once(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(80)) for name in ("a", "b"))
    rows = [(1, first, "en", "web", len(first))] * 2 + [(2, second, "en", "web", len(second)), (3, first, "en", "web", len(first))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    for step in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.remove_repeated_passages):
        docs = step(spark, docs, "")
    assert sorted(map(tuple, docs.collect())) == [rows[0], rows[2]]


def test_all_stages_in_sequence(spark, tmp_path):
    # Made-up prose: common words between words that occur once, so that the quality rules accept it.
    def prose(name, n):
        return "\n".join(f"The {name}one{i} of {name}two{i} and {name}three{i} in {name}four{i} to {name}five{i}." for i in range(n))

    item, shared = prose("exam", 4), prose("shared", 4)
    texts = {
        1: prose("a", 12), 2: prose("a", 12), 3: prose("b", 12) + "\n" + item, 4: prose("c", 12) + "\n" + shared,
        5: prose("d", 12) + "\n" + shared, 6: None, 7: "", 8: "# | # | " * 60, 9: prose("e", 12),
    }
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality string, dedup int, row int, taken string"
    rows = [(i, text, "en", None if i == 9 else "web", len(text or ""), f"q{i}", i, -i, "x") for i, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[-1]], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {row["doc_id"]: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(got) == [1, 4, 5, 9]
    for i, row in got.items():
        assert (row["quality"], row["dedup"], row["row"]) == (f"q{i}", i, -i)
        assert row["text"].split() == prose({1: "a", 4: "c", 5: "d", 9: "e"}[i], 12).split()
        assert row["n_chars"] == len(row["text"])
        assert 0 < row["taken"] <= 3 * row["n_words"]

    docs = docs.limit(0)
    for _, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, str(tmp_path))
        assert docs.count() == 0
