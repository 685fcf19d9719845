"""Rule-based quality filter: a threshold table compiled into one Spark projection.

Each rule names a measured ratio and the range in which a good document lies.
All measures and rules are evaluated in a single projection of built-in
functions, so the filter is one pass over the text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.llm.columns import let, words

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "and", "of", "to", "a", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "be", "this", "by",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine", "als",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par", "sur", "pas", "avec",
    "el", "y", "los", "del", "se", "las", "por", "con", "no", "su", "para", "es", "al", "lo", "como",
)


@dataclass(frozen=True)
class Rule:
    """A document passes where ``lowest <= measure <= highest``; ``measure`` is SQL over the measured columns."""

    name: str
    measure: str
    lowest: float = float("-inf")
    highest: float = float("inf")


#: A measure that divides by zero is NULL, and a NULL measure fails its rule.
RULES = (
    Rule("length", "n_words", lowest=50),
    Rule("repeated_windows", "n_repeat_words / n_words", highest=0.5),
    Rule("word_length", "word_chars / n_words", lowest=2, highest=12),
    Rule("symbols", "n_symbols / word_chars", highest=0.05),
    Rule("stop_words", "n_stop_words / n_words", lowest=0.05),
    Rule("repeated_lines", "n_dup_lines / n_lines", highest=0.4),
)


def repeated_window_words(word_array: Column, size: int = 3) -> Column:
    """Number of words covered by a ``size``-word window that occurs twice or more in the text.

    Each window becomes one long: its position in the lowest bits, as many as the
    text needs, below the leading bits of its hash.  Sorting brings equal windows
    together, and the positions of neighbours with equal hashes are merged.
    """
    n_words = F.size(word_array)
    starts = F.slice(word_array, 1, F.greatest(n_words - F.lit(size - 1), F.lit(0)))

    def covered(bits: Column) -> Column:
        one = F.lit(1).cast("long")
        windows = F.transform(
            starts,
            lambda first, i: F.call_function(
                "shiftleft", F.xxhash64(first, *[F.get(word_array, i + F.lit(k)) for k in range(1, size)]), bits
            ).bitwiseOR(i.cast("long")),
        )

        def twins(ordered: Column) -> Column:
            same = F.zip_with(
                ordered,
                F.slice(ordered, 2, F.size(ordered)),
                lambda a, b: F.when(F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.array(a, b)),
            )
            return F.flatten(F.array_compact(same))

        position = F.call_function("shiftleft", one, bits) - one
        spans = F.transform(
            let(F.sort_array(windows), twins),
            lambda window: let(window.bitwiseAND(position), lambda at: F.array(*[at + F.lit(k) for k in range(size)])),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return let(F.ceil(F.log2(n_words + F.lit(1))).cast("int"), covered).cast("long")


def measures(text: Column) -> Column:
    """A struct of the counts that the rules use, all over the whole text; NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.regexp_replace(text, f"[^{SYMBOLS}]+", "")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(symbols).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
            repeated_window_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda word: word.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return let(words(text), counts)


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, ``failed`` (names of failed rules) and ``kept``.

    Every row is judged by itself, so repeated rows get equal verdicts.  NULL
    and empty texts have zero words and fail.  An existing column ``quality`` is replaced.
    """

    def flat(m: Column) -> Column:
        repeated = (m["lines"]["all"] - m["lines"]["distinct"]).cast("long")
        lines = [m["lines"]["all"].cast("long").alias("n_lines"), repeated.alias("n_dup_lines")]
        return F.struct(*[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_repeat_words", "n_stop_words")], *lines)

    def judged(q: Column) -> Column:
        failed = F.array_compact(F.array(*[F.when(~passes(rule, q), F.lit(rule.name)) for rule in rules]))
        counts = [q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return let(failed, lambda names: F.struct(*counts, names.alias("failed"), (F.size(names) == 0).alias("kept")))

    # One expression that names the text's measures once: Spark copies it into a filter on
    # the verdict, and every further mention would measure the text again there.
    return docs.withColumn("quality", let(let(measures(F.col(text)), flat), judged))


def passes(rule: Rule, counts: Column) -> Column:
    """Whether the struct ``counts`` satisfies ``rule``."""
    value = measure_column(rule.measure, counts)
    return F.coalesce((value >= rule.lowest) & (value <= rule.highest), F.lit(False))


def measure_column(measure: str, counts: Column) -> Column:
    """``"a"`` or ``"a / b"`` over the fields of ``counts``; NULL where ``b`` is zero."""
    over, _, under = measure.partition(" / ")
    return F.try_divide(counts[over], counts[under]) if under else counts[over].cast("double")
