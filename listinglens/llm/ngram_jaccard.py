"""Group documents whose word n-grams have a high Jaccard similarity, by prefix filters under several orders.

Two sets that are similar enough share a token among the first few of each,
under any order of all tokens.  Sets that share such a prefix token under the
first order become candidates, and before they are compared token by token they must
share one under the other order too.  All orders put frequent tokens last.

Each set also has a bitmap, in which every token turns one bit over.  Two bitmaps
differ in no more bits than the sets differ in tokens, so most pairs that are not similar
are told from their bitmaps, where they meet.

Documents with equal sets form a class and are compared once.  A group of near copies
shares many tokens, so pairs within it are not listed.  In each turn, one class per token
serves as its pivot, and every class is compared with the most similar pivot outside its own
component.  When such turns find little more, only pairs between different components are left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listinglens.llm.components import connected_components
from listinglens.llm.key_filter import KeyFilter
from listinglens.llm.word_arrays import ODD, WordArrays, mix, pieces, word_arrays
from listinglens.session import StagingArea, stage

#: Factors that give each order its own sequence of tokens.
ORDERS = tuple(np.array([0x9FB21C651E98DF25, 0xA24BAED4963EE407], np.uint64))
#: A token in this share of a piece's sets is counted as a frequent one; so many are kept at most.
FREQUENT_SHARE = 0.004
MOST_FREQUENT = 1 << 18
#: Numbers of 64 bits that make up a set's coarse bitmap.
COARSE = [f"bits{i}" for i in range(8)]
#: Turns with new pivots go on while this share of their comparisons finds a link.
LEAST_GAIN = 1 / 4


class ShingleSets:
    """Distinct shingles of several texts: those of text ``i`` are ``tokens[first[i]:first[i + 1]]``, sorted."""

    def __init__(self, found: WordArrays, size: int):
        tokens, starts = found.windows(size)
        text = found.text_of[starts]
        counts = np.diff(found.first)
        short = np.flatnonzero((counts > 0) & (counts < size))
        whole = [mix(np.bitwise_xor.reduce(mix(found.hashes[a:b] + np.arange(b - a, dtype=np.uint64) * ODD), keepdims=True)) for a, b in zip(found.first[short], found.first[short + 1], strict=True)]
        tokens, text = np.concatenate([tokens, *whole]), np.concatenate([text, short])
        order = np.lexsort((tokens, text))
        tokens, text = tokens[order], text[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
        self.tokens, self.text = tokens[new], text[new]
        self.sizes = np.bincount(self.text, minlength=len(counts))
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.tokens ^ ODD), dtype=np.uint64)])
        self.ids = mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

    def bitmaps(self, sizes: np.ndarray) -> pa.Array:
        """Lists of 64-bit numbers with ``sizes`` bits per set; each token turns over the bit that its hash names."""
        first = np.concatenate([[0], np.cumsum(sizes)])
        bits = first[self.text] + (mix(self.tokens) % sizes[self.text].astype(np.uint64)).astype(np.int64)
        odd = np.zeros(first[-1], np.uint8)
        np.add.at(odd, bits, np.uint8(1))  # a count that wraps stays even or odd
        odd &= 1
        return pa.ListArray.from_arrays(pa.array(first // 64, pa.int32()), pa.array(np.packbits(odd).view(np.int64)))

    def ranked(self, order: np.uint64, frequent: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all tokens, each set's in the sequence of ``order``, and their places in it."""
        keys = mix(self.tokens * order) >> np.uint64(6)
        if len(frequent):
            at = np.minimum(np.searchsorted(frequent, self.tokens), len(frequent) - 1)
            keys |= np.where(frequent[at] == self.tokens, levels[at], 0).astype(np.uint64) << np.uint64(58)
        ranked = np.lexsort((keys, self.text))
        return ranked, np.arange(len(ranked)) - self.first[self.text[ranked]]


def frequent_tokens(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the binary length of their counts.

    A shingle in a given share of all sets reaches that share in some piece of
    the input, so none is missed.  The list only decides the order of tokens; the
    result is the same with any list.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = ShingleSets(word_arrays(batch.column("text"), lower=True), size)
            _, one_each = np.unique(sets.ids, return_index=True)
            tokens, counts = np.unique(sets.tokens[np.isin(sets.text, one_each)], return_counts=True)
            often = counts >= max(3, FREQUENT_SHARE * len(one_each))
            yield pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])], ["token", "n"])

    top = docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    rows = top.orderBy(F.col("n").desc(), "token").limit(MOST_FREQUENT).toPandas()
    tokens, counts = rows["token"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(tokens)
    return tokens[order], np.minimum(63, np.ceil(np.log2(counts[order] + 1))).astype(np.int64)


def group_similar(docs: DataFrame, percent: int = 75, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked where their sets of ``size``-word shingles, in lower case,
    have a Jaccard similarity of ``percent`` % or more; ``component_id`` is the least
    id reachable by links.  A shorter text has its whole word sequence as one
    shingle.  Texts without words, NULL included, are linked with nothing.  An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    frequent, levels = frequent_tokens(rows, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = ShingleSets(word_arrays(batch.column("text"), lower=True), size)
            _, one_each = np.unique(sets.ids, return_index=True)
            ranked, place = sets.ranked(ORDERS[0], frequent, levels)
            length = np.where(np.isin(np.arange(len(sets.ids)), one_each), sets.sizes - -(-sets.sizes * percent // 100) + 1, 0)
            prefix = ranked[place < length[sets.text[ranked]]]
            first = np.concatenate([[0], np.cumsum(np.bincount(sets.text[prefix], minlength=len(sets.ids)))])
            tokens = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(sets.tokens[prefix].view(np.int64)))
            coarse = sets.bitmaps(np.full(len(sets.ids), 64 * len(COARSE))).flatten().to_numpy().reshape(-1, len(COARSE)).T

            # Two to four bits per token, a power of two, so that bitmaps of different lengths can be folded to the same one.
            fine = sets.bitmaps(1 << np.maximum(11, np.ceil(np.log2(2 * sets.sizes + 1)).astype(np.int64)))
            columns = [batch.column("doc_id"), pa.array(sets.ids), pa.array(sets.sizes), tokens, fine, *map(pa.array, coarse)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "set_id", "n", "prefix", "bitmap", *COARSE])

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = ShingleSets(word_arrays(batch.column("text"), lower=True), size)

            # Under the second order, so that a set begins with its second prefix.
            ranked, _ = sets.ranked(ORDERS[1], frequent, levels)
            tokens = pa.ListArray.from_arrays(pa.array(sets.first, pa.int32()), pa.array(sets.tokens[ranked].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(sets.ids), tokens], ["set_id", "tokens"])

    def coarse_difference(a: str, b: str) -> Column:
        return reduce(Column.__add__, [F.bit_count(F.col(f"{a}{bits}").bitwiseXOR(F.col(f"{b}{bits}"))) for bits in COARSE])

    def fine_difference(a: str, b: str) -> Column:
        length = F.least(F.size(f"{a}bitmap"), F.size(f"{b}bitmap"))

        def folded(bitmap: Column) -> Column:
            """Halves folded onto each other are the bitmap that half as many bits would give."""
            halves = F.slice(bitmap, F.lit(1), length), F.slice(bitmap, length + 1, length)
            return F.when(F.size(bitmap) == length, bitmap).otherwise(F.zip_with(*halves, Column.bitwiseXOR))

        differing = F.zip_with(folded(F.col(f"{a}bitmap")), folded(F.col(f"{b}bitmap")), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        return F.aggregate(differing, F.lit(0), Column.__add__)

    def may_link(a: str, b: str, difference: Callable[[str, str], Column]) -> Column:
        """Whether sizes and bitmaps leave a link possible between the classes whose columns begin with ``a`` and ``b``."""
        n, m = F.col(f"{a}n"), F.col(f"{b}n")
        fits = (100 * n >= percent * m) & (100 * m >= percent * n)
        return fits & ((100 + percent) * difference(a, b) <= (100 - percent) * (n + m))

    def least_shared(n: str, m: str) -> Column:
        """How many tokens the prefixes of two linked sets share at least, by their sizes.

        Linked sets have ``common`` tokens or more in common.  Behind the k-th of these, in either
        set, lie ``common - k`` more, so it is in both prefixes if these leave out no more tokens than that.
        """
        common = F.ceil(F.lit(percent) * (F.col(n) + F.col(m)) / (100 + percent))
        return F.any_value(common - F.ceil(F.greatest(n, m) * F.lit(percent) / 100) + 1)

    def second_prefix(tokens: str) -> Column:
        return F.slice(tokens, F.lit(1), F.size(tokens) - F.ceil(F.size(tokens) * F.lit(percent) / 100).cast("int") + F.lit(1))

    bits = ", ".join(f"{b} bigint" for b in COARSE)
    of_token = Window.partitionBy("token")

    def with_pivots(tokens: DataFrame, turn: int) -> DataFrame:
        """Add the class that all classes of a token are compared with in this ``turn``, and its component."""
        drawn = of_token.orderBy(F.xxhash64(F.lit(turn), "token", "set_id"))
        return tokens.withColumn("pivot", F.first(F.struct("set_id", "component")).over(drawn))

    with StagingArea(rows.sparkSession, "near-copies") as area:
        with StagingArea(rows.sparkSession, "near-copies-described") as own:
            described = own.stage(rows.mapInArrow(describe, f"doc_id {id_type}, set_id bigint, n bigint, prefix array<bigint>, bitmap array<bigint>, {bits}"), "described")
            members = stage(described.select("doc_id", "set_id", "n"), "shingle-sets")
            bitmaps = [F.first(c).alias(c) for c in ("n", *COARSE, "bitmap")]
            classes = area.stage(described.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("least"), *bitmaps), "set-classes")

            # Tokens that lie in the prefixes of several classes.
            by_token = described.select(F.explode("prefix").alias("token"), "set_id").repartition("token").distinct()
            is_shared = F.min("set_id").over(of_token) != F.max("set_id").over(of_token)
            by_token = by_token.withColumn("is_shared", is_shared).where("is_shared").select("token", "set_id", F.col("set_id").alias("component"))
            shared = area.stage(with_pivots(by_token, 1).drop("component"), "shared-tokens")

        def possible(pairs: DataFrame, described: DataFrame, columns: list[str], difference: Callable[[str, str], Column]) -> DataFrame:
            """The pairs that sizes and bitmaps leave, with these ``columns`` of both ends, as ``described``."""
            for end in ("a", "b"):
                pairs = pairs.join(described.select(F.col("set_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("n", *columns)]), end)
            return pairs.where(may_link("a_", "b_", difference))

        def compare(pairs: DataFrame) -> DataFrame:
            """The pairs (``a``, ``b``) that share a prefix token under the second order too, and whether they are ``linked``."""
            with StagingArea(rows.sparkSession, "compare") as own:
                pairs = own.stage(pairs.select("a", "b"), "tried")
                ends = own.stage(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "ends")
                fine, is_end = classes.select("set_id", "n", "bitmap"), KeyFilter(ends)
                tried = fine.select("*", is_end.mark("set_id")).mapInArrow(is_end.keep, fine.schema)
                pairs = own.stage(possible(pairs, tried, ["bitmap"], fine_difference).select("a", "b"), "pairs")
                asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
                asked = own.stage(classes.select("set_id", "least").join(asked, "set_id", "left_semi").select(F.col("least").alias("doc_id")), "asked")
                is_asked = KeyFilter(asked)
                sets = rows.select("text", is_asked.mark("doc_id")).mapInArrow(lambda batches: unfold(is_asked.keep(batches)), "set_id bigint, tokens array<bigint>")
                sets = sets.dropDuplicates(["set_id"])
                left, right = (sets.select(F.col("set_id").alias(end), F.col("tokens").alias(f"{end}_tokens")) for end in ("a", "b"))
                both = pairs.join(left, "a").join(right, "b").where(F.arrays_overlap(second_prefix("a_tokens"), second_prefix("b_tokens")))
                common, total = F.size(F.array_intersect("a_tokens", "b_tokens")), F.size("a_tokens") + F.size("b_tokens")
                return area.stage(both.select("a", "b", (100 * common >= percent * (total - common)).alias("linked")), "compared")

        def place(tokens: DataFrame, links: DataFrame, turn: int) -> DataFrame:
            """Those ``tokens`` that are shared between components by ``links``, with the component of each class and the pivots of ``turn``."""
            joined = connected_components(links).withColumnRenamed("node", "set_id")
            placed = tokens.select("token", "set_id").join(joined, "set_id", "left").repartition("token")
            placed = placed.withColumn("component", F.coalesce("component", "set_id"))
            placed = placed.withColumn("is_divided", F.min("component").over(of_token) != F.max("component").over(of_token))
            return area.stage(with_pivots(placed.where("is_divided").drop("is_divided"), turn), "placed-tokens")

        links, placed = None, shared.withColumn("component", F.col("set_id"))
        turn, is_worth_it = 1, True
        while is_worth_it:
            tried = placed.where(F.col("component") != F.col("pivot.component"))
            tried = possible(tried.select(F.col("set_id").alias("a"), F.col("pivot.set_id").alias("b")).distinct(), classes, COARSE, coarse_difference)
            nearest = F.min_by("b", coarse_difference("a_", "b_") / (F.col("a_n") + F.col("b_n"))).alias("b")
            compared = compare(tried.groupBy("a").agg(nearest))
            n_tried, n_linked = compared.agg(F.count(F.lit(1)), F.count_if("linked")).first()
            is_worth_it = n_linked > LEAST_GAIN * n_tried
            found = compared.where("linked").select("a", "b")
            links = links.union(found) if links else found
            turn += 1
            if n_linked:
                placed = place(placed, links, turn)

        # Both sides have the same columns, so that they are shuffled once.
        placed = placed.drop("pivot").join(classes.select("set_id", "n", *COARSE), "set_id")
        others = F.expr("one.token = other.token AND one.component < other.component")
        rest = placed.alias("one").join(placed.alias("other"), others).where(may_link("one.", "other.", coarse_difference))
        ends = F.col("one.set_id").alias("a"), F.col("other.set_id").alias("b")
        rest = rest.groupBy(*ends).agg(F.count(F.lit(1)).alias("n_shared"), least_shared("one.n", "other.n").alias("least"))
        last = compare(rest.where("n_shared >= least"))

        groups = connected_components(links.union(last.where("linked").select("a", "b"))).withColumnRenamed("node", "set_id")
        grouped = classes.select("set_id", "least").join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
        names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
        named = stage(grouped.join(names, "component").select("set_id", "component_id"), "set-groups")
    return members.join(named, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
