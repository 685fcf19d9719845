"""Count the tokens of texts under a public tokenizer without tokenizing every word.

Most words of a text are whole tokens.  Which vocabulary strings encode alone
as one token is proved once with the tokenizer itself; those are counted
directly, and only other words go through the tokenizer's merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from listinglens.llm.word_arrays import pieces

WORD_END = "</w>"
#: Texts of these characters alone are normalized by lower-casing; Python and the tokenizer agree on their blanks.
PLAIN = re.compile(r"[\x00-\x1B -\u024F\u2010-\u2027\u2030-\u205E\u20A0-\u20AC]*")
#: How a ``word_bpe`` vocabulary cuts a lower-case ASCII word before merging.
ASCII_PRE_TOKEN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: Words remembered per Python worker; the memory is emptied when full.
REMEMBERED = 500_000


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings, without their word end, that are one token when they stand alone as a pre-token."""
    words = [token.removesuffix(WORD_END) for token in tokenizer.get_vocab(with_added_tokens=False) if token.endswith(WORD_END)]
    return frozenset(word for word in words if len(tokenizer.model.tokenize(word)) == 1)


class TokenCounter:
    """Counts the tokens of texts; what was found for a word is remembered."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.whole = tokenizer, whole
        self.known: dict[str, int] = {}
        special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def words(self, text: str) -> list[str]:
        """Normalized words between blanks; no token spans a blank."""
        if PLAIN.fullmatch(text):
            return text.lower().split()
        return [word for word in self.tokenizer.normalizer.normalize_str(text).split(" ") if word]

    def of_word(self, word: str) -> int:
        """Tokens of a word: whole tokens count directly, only other pre-tokens are merged."""
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        if word.isascii() and word.isprintable():
            pre_tokens = ASCII_PRE_TOKEN.findall(word)
        else:
            pre_tokens = [pre_token for pre_token, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]
        merge = self.tokenizer.model.tokenize
        self.known[word] = n = sum(1 if token in self.whole else len(merge(token)) for token in pre_tokens)
        return n

    def count(self, text: str) -> int:
        """Tokens of the whole text; a special token's string inside it is one token."""
        known, parts = self.known, self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            for word in self.words(part):
                n = known.get(word)
                total += self.of_word(word) if n is None else n
        return total


@lru_cache(maxsize=1)
def worker_counter(tokenizer_file: str) -> TokenCounter:
    """The counter of this Python worker, kept for its later tasks."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return TokenCounter(tokenizer, whole_tokens(tokenizer))


def count_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``tokenizer_file`` is a ``word_bpe`` file of the ``tokenizers`` library, at a
    path that every executor can read.  NULL and empty texts have zero tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(tokenizer_file)
        for batch in pieces(batches):
            texts = ["" if value is None else value for value in batch.column(1).to_pylist()]
            sizes = [len(value.encode()) for value in texts]
            numbers = [counter.count(value) for value in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    rows = docs.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text")
    return rows.mapInArrow(count, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
