"""The quality query's columns and counts against plain Python, on made-up texts."""

from __future__ import annotations

import re
from collections import Counter

from listinglens.llm.queries import judge_quality


def test_columns_and_counts(spark, tmp_path):
    line = "The same line of words"
    texts = [None, "", " \n ", f"{line}\n{line}\n\n{line}", " ".join(f"word{i}" for i in range(60)), "a b c " * 30, "# one | two $ <é>\n" * 2]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = judge_quality(spark, str(tmp_path))
    assert got.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    for row in got.collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [part for part in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", part)]
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if windows[w] > 1 for k in range(i, i + 3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == counts
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])
