"""Rows with wanted keys are found without a shuffle of the table that holds them."""

from __future__ import annotations

from builders import below
from listinglens.llm import ngram_jaccard
from listinglens.llm.key_filter import KeyFilter
from listinglens.session import StagingArea


def test_filter_passes_all_wanted_rows_and_few_others(spark):
    table = spark.range(40_000).selectExpr("CAST(id AS STRING) AS name", "id")
    for wanted in (table.where("id % 10 = 3"), table.where("id < 0"), spark.createDataFrame([("7",), (None,)], "name string")):
        is_wanted = KeyFilter(wanted.select("name"))
        found = table.select("*", is_wanted.mark("name")).mapInArrow(is_wanted.keep, table.schema)
        assert found.columns == table.columns
        assert wanted.select("name").where("name IS NOT NULL").subtract(found.select("name")).count() == 0
        assert found.count() <= wanted.count() + table.count() / 16


def test_texts_are_not_shuffled_to_compare_a_few(spark, monkeypatch):
    plans = []

    class Recorded(StagingArea):
        def stage(self, df, name):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return super().stage(df, name)

    monkeypatch.setattr(ngram_jaccard, "StagingArea", Recorded)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(0, text), (1, text + " more"), (2, "something else"), (3, text + " and more")], "doc_id bigint, text string")
    groups = {row["doc_id"]: row["component_id"] for row in ngram_jaccard.group_similar(docs).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 0}
    read = [subtree for plan in plans for subtree in below(plan, "MapInArrow")]
    assert len(read) > 2 and not any("Join" in subtree for subtree in read)
