"""Pack tokenized documents into sequences of fixed length by best-fit decreasing.

Pieces are placed from the longest to the shortest, each into the open sequence
with the least room that still holds it.  Pieces of equal length are
interchangeable, so the whole packing follows from how many pieces there are of
each length.  The plan is made from these counts alone: a segment tree over the
remaining room finds the tightest open sequences in logarithmic time, and a run of
equal pieces goes into a run of equal sequences in one step.  Its size depends on
the sequence length, not on the number of documents.  Spark numbers the pieces of
each length, and each piece looks its place up in the plan.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listinglens.llm.token_counts import ASCII_PRE_TOKEN, TokenCounter
from listinglens.llm.word_arrays import pieces
from listinglens.session import stage

#: Words whose ids a Python worker remembers; the memory is emptied when full.
REMEMBERED = 1_000_000
#: Tasks whose counts are summed up together when pieces are numbered.
TASKS_PER_GROUP = 1000


class OpenSequences:
    """Runs of sequences with equal room, found by the least room that is large enough.

    A segment tree over the rooms 0 to ``length`` marks which of them are present.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.present = [False] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` sequences from number ``first`` on, each with ``room`` left."""
        self.runs.setdefault(room, []).append((first, count))
        node = room + self.leaves
        while node and not self.present[node]:
            self.present[node] = True
            node //= 2

    def take(self, needed: int) -> tuple[int, int, int] | None:
        """Remove a run with the least room of at least ``needed``: its room, first number and count."""
        node = needed + self.leaves
        while not self.present[node]:
            while node & 1:  # up to the first subtree that begins right of this one
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.present[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        if not self.runs[room]:
            self.present[node] = False
            while node > 1 and not (self.present[node] or self.present[node ^ 1]):
                node //= 2
                self.present[node] = False
        return room, first, count


@dataclass
class Plan:
    """Steps of the packing, in the order of ``keys``, which combine a length and a piece's number in it.

    The pieces of a step fill sequence after sequence from ``sequence`` on, ``each`` of
    them per sequence, and the first one in a sequence stands at ``offset``.
    """

    keys: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    each: np.ndarray

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its length and its number among the pieces of that length."""
        keys = plan_key(length, number)
        step = np.searchsorted(self.keys, keys, "right") - 1
        place = keys - self.keys[step]
        return self.sequence[step] + place // self.each[step], self.offset[step] + place % self.each[step] * length


def plan_key(length: np.ndarray, number: np.ndarray) -> np.ndarray:
    """One number that sorts by length, then by a piece's number; there is room for 2**44 pieces of a length."""
    return (length.astype(np.int64) << 44) | number


def plan_packing(counts: Mapping[int, int], length: int) -> Plan:
    """Best-fit decreasing for ``counts`` pieces of each length, into sequences of ``length``."""
    still_open, n_sequences, steps = OpenSequences(length), 0, []
    for size in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[size]:
            left = counts[size] - placed
            room, first, count = still_open.take(size) or (length, n_sequences, -(-left // (length // size)))
            n_sequences = max(n_sequences, first + count)
            each = room // size
            full = min(count, left // each)
            rest = min(left - full * each, each) if full < count else 0
            steps.append((size << 44 | placed, first, length - room, each))
            placed += full * each + rest
            if full:
                still_open.add(room - each * size, first, full)
            if rest:
                still_open.add(room - rest * size, first + full, 1)
            if untouched := count - full - (rest > 0):
                still_open.add(room, first + full + (rest > 0), untouched)
    return Plan(*np.array(sorted(steps), np.int64).reshape(-1, 4).T)


class TokenIds(TokenCounter):
    """Token ids of texts as little-endian 32-bit numbers; those of a word are remembered."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer, frozenset())
        self.ids: dict[str, bytes] = {}
        self.ids_of_special = {token.content: ids_bytes([number]) for number, token in tokenizer.get_added_tokens_decoder().items()}

    def ids_of_word(self, word: str) -> bytes:
        """Ids of a normalized word without blanks."""
        if len(self.ids) >= REMEMBERED:
            self.ids.clear()
        if word.isascii() and word.isprintable():
            pre_tokens = ASCII_PRE_TOKEN.findall(word)
        else:
            pre_tokens = [pre_token for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        merge = self.tokenizer.model.tokenize
        self.ids[word] = ids = ids_bytes([token.id for pre_token in pre_tokens for token in merge(pre_token)])
        return ids

    def of_text(self, text: str) -> bytes:
        """Ids of the whole text; a special token's string inside it is that token."""
        known, found, end = self.ids, [], 0
        for special in [*self.special.finditer(text), None]:
            for word in self.words(text[end : special.start() if special else len(text)]):
                ids = known.get(word)
                found.append(self.ids_of_word(word) if ids is None else ids)
            if special:
                found.append(self.ids_of_special[special.group()])
                end = special.end()
        return b"".join(found)


def ids_bytes(ids: list[int]) -> bytes:
    """Unsigned 32-bit numbers, little-endian."""
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def worker_ids(tokenizer_file: str) -> TokenIds:
    """The encoder of this Python worker, kept for its later tasks."""
    return TokenIds(Tokenizer.from_file(tokenizer_file))


def cut_documents(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Pieces of at most ``length`` tokens with their ids.

    ``task`` is the number of the Spark task that wrote a piece, and ``place`` counts the
    task's pieces of equal length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_ids(tokenizer_file), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in pieces(batches):
            rows = []
            for owner, text in enumerate(batch.column("text").to_pylist()):
                tokens = encoder.of_text(text or "") + end
                for piece, first in enumerate(range(0, len(tokens), 4 * length)):
                    ids = tokens[first : first + 4 * length]
                    size = len(ids) // 4
                    rows.append((owner, piece, piece * length, size, ids, zlib.crc32(ids), task, seen[size]))
                    seen[size] += 1
            owner, *columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *map(pa.array, columns)], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece bigint, start bigint, length bigint, ids binary, ids_crc32 bigint, task bigint, place bigint"
    names = [field.split()[0] for field in schema.split(", ")]
    return docs.mapInArrow(cut, schema)


def number_within_length(cut: DataFrame) -> DataFrame:
    """``cut`` with ``number``, which counts the pieces of each length from 0 without gaps.

    ``cut`` has the ``task`` that wrote a row and its ``place`` among the rows of its
    length there.  Running sums go over groups of tasks first, then over the tasks of
    a group, so no task handles all pieces of a frequent length.
    """
    per_task = cut.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    per_task = per_task.withColumn("tasks", F.floor(F.col("task") / TASKS_PER_GROUP))
    earlier = Window.partitionBy("length").orderBy("tasks").rowsBetween(Window.unboundedPreceding, -1)
    groups = per_task.groupBy("length", "tasks").agg(F.sum("n").alias("n")).select("length", "tasks", F.sum("n").over(earlier).alias("before"))
    within = Window.partitionBy("length", "tasks").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.withColumn("inside", F.sum("n").over(within)).join(groups, ["length", "tasks"])
    firsts = firsts.select("task", "length", (F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("first"))
    return cut.join(firsts, ["task", "length"]).withColumn("number", F.col("first") + F.col("place"))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it stands in the packed sequences, and its token ids.

    A document is its token ids and then ``end_id``; only documents longer than
    ``length`` are cut, into pieces of that length and a last, shorter one.  Columns:
    ``doc_id``, ``piece`` from 0, ``start`` (the document's tokens before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers), ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Sequences have no gaps.  NULL and empty texts are
    ``end_id`` alone, repeated rows are packed each by itself, and an empty table gives no pieces.

    ``tokenizer_file`` is a ``word_bpe`` file at a path that every executor can read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    cut = stage(cut_documents(rows, tokenizer_file, length, end_id), "token-pieces")
    plan = plan_packing({row["length"]: row["count"] for row in cut.groupBy("length").count().collect()}, length)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.places(size.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = number_within_length(cut).withColumn("at", place("length", "number"))
    return placed.select("doc_id", F.col("piece").cast("int").alias("piece"), "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset")
