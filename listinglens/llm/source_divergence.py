"""Compare the word use of sources: which differ most, and by which terms.

A first pass over the documents counts exactly in how many each term occurs, and keeps
the frequent terms of each language.  These get dense slots by minimal perfect hashing,
in shards of bounded size.  A second pass broadcasts the shards, finds each term's slot,
checks it against the stored key, and adds to the slots of the document's group.  Where the
kept terms need more memory than one broadcast may have, there are several such passes,
each with the next shards.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.llm.perfect_hash import PerfectHash, padded
from listinglens.llm.word_arrays import hash_spans, pieces, word_arrays
from listinglens.session import StagingArea, stage

#: Bytes of terms: letters A-Z in lower case and everything beyond ASCII; all others become blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Terms of a shard, on average, and bytes of the shards that are broadcast together.
SHARD_TERMS = 1 << 15
BROADCAST_BYTES = 64_000_000
#: Counts that a task holds before it hands them on.
HELD_TERMS = 300_000
HELD_SLOTS = 1 << 23
#: Slots whose counts are compared together for all sources.
BLOCK = 1024
BILLION = 10**9


def document_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``n``, its documents so far, possibly in several rows; ``hash`` belongs to the term."""

    def flush(counts: dict[str, Counter]) -> pa.RecordBatch:
        terms = [term for of_lang in counts.values() for term in of_lang]
        lengths = np.array([len(term) for term in terms], np.int64)
        hashes = hash_spans(padded(b"".join(terms)), np.cumsum(lengths) - lengths, lengths)
        langs = np.repeat(list(counts), [len(of_lang) for of_lang in counts.values()])
        n = [n for of_lang in counts.values() for n in of_lang.values()]
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.binary()), pa.array(hashes.view(np.int64)), pa.array(n)], names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in pieces(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if terms := set(text.encode().translate(TERM_BYTES).split()):
                    counts.setdefault(lang, Counter()).update(terms)
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield flush(counts)
                counts = {}
        if counts:
            yield flush(counts)

    names = ["lang", "term", "hash", "n"]
    return docs.select("lang", "text").mapInArrow(count, "lang string, term binary, hash bigint, n bigint")


def hash_tables(terms: DataFrame) -> DataFrame:
    """Perfect hash tables of ``terms``: ``lang``, ``shard`` of ``shards``, ``numbers``, and ``terms`` in slot order."""

    def build(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        table = PerfectHash.build(group.column("term").to_pylist())
        return pa.table({
            "lang": pa.array([key[0].as_py()], pa.string()), "shard": pa.array([key[1].as_py()], pa.int64()),
            "shards": group.column("shards").slice(0, 1), "numbers": pa.array([table.numbers], pa.list_(pa.int32())),
            "terms": pa.array([table.keys()], pa.list_(pa.binary())),
        })

    of_lang = terms.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SHARD_TERMS).alias("shards"))
    sharded = terms.join(of_lang, "lang").withColumn("shard", F.shiftrightunsigned("hash", 32) % F.col("shards"))
    return sharded.groupBy("lang", "shard").applyInArrow(build, "lang string, shard bigint, shards bigint, numbers array<int>, terms array<binary>")


def recount(docs: DataFrame, tables: DataFrame) -> DataFrame:
    """How often each source uses the terms of ``tables``: ``lang``, ``source``, ``shard``, ``slot``, ``n``, possibly in several rows."""
    held = {}
    for row in tables.toArrow().to_pylist():
        data, ends = b"".join(row["terms"]), np.cumsum([len(term) for term in row["terms"]])
        held.setdefault(row["lang"], (row["shards"], {}))[1][row["shard"]] = (np.array(row["numbers"], np.int32), data, ends)
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def flush(slots: dict[tuple[str, str, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (lang, source, shard), counts in slots.items():
            used = np.flatnonzero(counts)
            same = [pa.repeat(pa.scalar(value, dtype), len(used)) for value, dtype in ((lang, pa.string()), (source, pa.string()), (shard, pa.int64()))]
            yield pa.RecordBatch.from_arrays([*same, pa.array(used), pa.array(counts[used])], ["lang", "source", "shard", "slot", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {lang: (shards, {i: PerfectHash(*parts) for i, parts in some.items()}) for lang, (shards, some) in shared.value.items()}
        slots: dict[tuple[str, str, int], np.ndarray] = {}
        for batch in pieces(batches):
            # Texts in the order of their groups, so that the words of a group stand together.
            rows = sorted(zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True))
            found = word_arrays(pa.array([text.encode().translate(TERM_BYTES) for *_, text in rows], pa.large_binary()))
            last = 0
            for (lang, source), texts in groupby(rows, key=itemgetter(0, 1)):
                first, last = last, last + sum(1 for _ in texts)
                words = np.arange(found.first[first], found.first[last])
                shards, of_lang = tables.get(lang, (1, {}))
                shard_of = (found.hashes[words] >> np.uint64(32)) % np.uint64(shards)
                for shard, table in of_lang.items():
                    mine = words[shard_of == shard]
                    at = table.find(found.data, found.starts[mine], found.ends[mine] - found.starts[mine], found.hashes[mine])
                    counts = np.bincount(at[at >= 0], minlength=len(table.ends))
                    slots[lang, source, shard] = slots.get((lang, source, shard), 0) + counts
                if len(slots) * SHARD_TERMS > HELD_SLOTS:
                    yield from flush(slots)
                    slots = {}
        yield from flush(slots)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, shard bigint, slot bigint, n bigint")


def proportion(count: str, total: str, terms: str) -> Column:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), exactly."""
    return F.expr(f"1 + {BILLION} * CAST({count} + 2 AS decimal(28, 0)) div CAST({total} + 2 * {terms} AS decimal(28, 0))")


def block_differences(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """Differences between all sources of a language, summed per block of slots: ``lang``, ``source``, ``item``, ``value``.

    ``sources`` has every source of the language once per block, with its ``total``, the language's
    kept ``terms`` and the block's ``slots``, so terms that a source never uses count too.
    """

    def compare(counted: pa.Table, sources: pa.Table) -> pa.Table:
        names, slots = sources.column("source").to_pylist(), sources.column("slots")[0].as_py()
        uses = np.zeros((len(names), slots), np.int64)
        row = pc.index_in(counted.column("source"), sources.column("source").combine_chunks())
        uses[row.to_numpy(), counted.column("slot").to_numpy() % BLOCK] = counted.column("n").to_numpy()
        # Long division in steps of three digits keeps every number within 64 bits.
        total = (sources.column("total").to_numpy() + 2 * sources.column("terms").to_numpy())[:, None]
        part, rest = np.divmod(uses + 2, total)
        for _ in range(3):
            digits, rest = np.divmod(rest * 1000, total)
            part = part * 1000 + digits
        p = part + 1
        values = [(np.square(p - q) // (p + q)).sum(axis=1) for q in p]
        return pa.table({
            "lang": pa.repeat(sources.column("lang")[0], len(names) ** 2), "source": pa.array(np.repeat(names, len(names)), pa.string()),
            "item": pa.array(names * len(names), pa.string()), "value": np.concatenate(values),
        })

    keys = ("lang", "shard", "block")
    return counts.groupBy(*keys).cogroup(sources.groupBy(*keys)).applyInArrow(compare, "lang string, source string, item string, value bigint")


def compare_sources(
    docs: DataFrame, least_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """How far the word use of each source is from the others of its language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case; those in
    ``least_docs`` documents of a language or more are kept.  A term's proportion p in a source is
    1 + floor(10^9 (n + 2) / (N + 2 V)), with n of the source's N uses of the language's V kept terms.
    Two proportions differ by floor((p - q)^2 / (p + q)).  Rows of the part ``pair`` give the sum of
    differences to every other source; those of the part ``term`` the ``top`` terms that the source uses
    more than its language does.  Ranks go by value, then by item.

    NULL texts, languages and sources count as empty strings, and repeated rows as documents of
    their own.  A source without terms still has its pairs; an empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    with StagingArea(docs.sparkSession, "source-terms") as area:
        counted = document_counts(docs).groupBy("lang", "term").agg(F.sum("n").alias("n"), F.first("hash").alias("hash"))
        tables = area.stage(hash_tables(area.stage(counted.where(F.col("n") >= least_docs), "frequent-terms")), "hash-tables")

        # Shards that are broadcast together; a pass over the documents serves each such share.
        size = F.expr("20 * size(terms) + aggregate(terms, 0L, (total, term) -> total + length(term))")
        shares, used = [[]], 0
        for shard in tables.select("lang", "shard", size.alias("size")).orderBy("lang", "shard").collect():
            if used and used + shard["size"] > BROADCAST_BYTES:
                shares.append([])
                used = 0
            used += shard["size"]
            shares[-1].append(F.struct(F.lit(shard["lang"]).alias("lang"), F.lit(shard["shard"]).cast("long").alias("shard")))
        passes = [recount(docs, tables.where(F.struct("lang", "shard").isin(share))) for share in shares if share]
        keys = ["lang", "shard", "slot"]
        none = tables.select("lang", F.lit("").alias("source"), "shard", F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("n")).limit(0)
        uses = area.stage(reduce(DataFrame.union, passes, none).groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "term-uses")

        # Every source of every language with its uses of kept terms.
        terms = tables.groupBy("lang").agg(F.sum(F.size("terms")).alias("terms"))
        totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
        sources = area.stage(sources.fillna(0, ["total", "terms"]), "sources")

        blocks = tables.select("lang", "shard", F.size("terms").alias("size"), F.explode(F.expr(f"sequence(0, (size(terms) - 1) div {BLOCK})")).alias("block"))
        blocks = blocks.select("lang", "shard", "block", F.least(F.lit(BLOCK), F.col("size") - BLOCK * F.col("block")).alias("slots"))
        differences = block_differences(uses.withColumn("block", F.expr(f"slot div {BLOCK}")), sources.join(blocks, "lang"))
        differences = differences.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        others = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
        pairs = others.join(differences, ["lang", "source", "item"], "left").fillna(0, ["value"])

        in_lang = uses.groupBy(keys).agg(F.sum("n").alias("lang_n"))
        lang_totals = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"))
        used = uses.join(in_lang, keys).join(sources, ["lang", "source"]).join(lang_totals, "lang")
        used = used.withColumns({"p": proportion("n", "total", "terms"), "q": proportion("lang_n", "lang_total", "terms")}).where("p > q")
        order = F.col("value").desc(), F.col("item")
        names = tables.select("lang", "shard", F.posexplode("terms").alias("slot", "term")).select(*keys, F.col("term").cast("string").alias("item"))
        used = used.withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")).join(names, keys)
        best = used.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))).where(F.col("rank") <= top)

        ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
        columns = ["item", "value", "rank"]
        parts = [rows.select("lang", "source", F.lit(part).alias("part"), *columns) for part, rows in (("pair", ranked), ("term", best))]
        return stage(parts[0].union(parts[1]), "source-divergence")
