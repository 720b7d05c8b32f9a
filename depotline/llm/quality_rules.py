"""Quality rules as a ledger: every rule is evaluated once per document and kept as one bit.

:func:`rule_ledger` measures each text and stores its measurements and a
mask of failed rules.  Policies are masks too, so applying, comparing or
revising a policy reads the ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.llm.words import Words, slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_bars", "n_upper", "n_lower")
WINDOW = 8

Measures = Callable[[str], Column]

#: Rules in bit order: the condition under which a document fails. New rules go to the end; bits are never reused.
RULES: dict[str, Callable[[Measures], Column]] = {
    "too_few_words": lambda m: m("n_words") < 20,
    "repeated_passages": lambda m: 100 * m("n_repeat_words") > 30 * m("n_words"),
    "many_symbols": lambda m: 100 * m("n_symbols") > 50 * m("n_words"),
    "repeated_lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
    "mostly_upper_case": lambda m: m("n_upper") > m("n_lower"),
    "table_of_words": lambda m: 10 * m("n_bars") > 3 * m("n_words"),
    "odd_word_length": lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 20 * m("n_words")),
}

#: The rules that each published version of the policy enforces.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines", "mostly_upper_case", "table_of_words",
           "odd_word_length"),
}


def _in_class(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters.encode(), np.uint8))


SYMBOLS, BARS = _in_class("#*$%&|<>"), _in_class("|")
UPPER, LOWER = _in_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _in_class("abcdefghijklmnopqrstuvwxyz")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated_words(runs: np.ndarray) -> int:
    """Words covered by runs that occur at least twice."""
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(runs) + WINDOW, np.int64)
    at = np.flatnonzero(np.isin(runs, twice))
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(covered)[:-1]))


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every measurement of each text; null and empty texts measure 0."""
    words = Words(texts)
    data, bounds = words.data, words.bounds
    characters = words.inside & ((data & 0xC0) != 0x80)
    runs, run_ends = words.windows(WINDOW, words.word_hashes())

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, bounds[1:]]))
    filled = np.diff(np.concatenate([[0], np.cumsum(words.inside)])[np.stack([starts, ends])], axis=0)[0] > 0
    text_of = np.searchsorted(bounds[1:], starts[filled], "right")
    lines = words.hashes(starts[filled], ends[filled])
    line_ends = np.searchsorted(text_of, np.arange(len(texts)), "right")
    n_lines = np.diff(np.concatenate([[0], line_ends]))
    unique = [len(np.unique(lines[e - n:e])) for e, n in zip(line_ends, n_lines, strict=True)]
    return {
        "n_words": np.diff(words.first), "word_chars": _per_text(characters, bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds), "n_dup_lines": n_lines - np.array(unique, np.int64),
        "n_repeat_words": np.array([_repeated_words(runs[a:b]) for a, b in zip(words.first[:-1], run_ends, strict=True)], np.int64),
        "n_lines": n_lines, "n_bars": _per_text(BARS[data], bounds),
        "n_upper": _per_text(UPPER[data], bounds), "n_lower": _per_text(LOWER[data], bounds),
    }


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def measured(texts: pa.Array) -> pa.Array:
    parts = [measure(part) for part in slices(texts)]
    columns = [np.concatenate([p[m] for p in parts] or [np.zeros(0)]).astype(np.int64) for m in MEASURES]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def failures(measures: Measures = F.col) -> Column:
    """Mask of the rules that a row of measurements fails."""
    bits = [F.when(rule(measures), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def accepted(failed_rules: Column, policy: str) -> Column:
    """Whether a mask of failed rules passes every rule that a policy enforces."""
    return failed_rules.bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, every measurement and ``failed_rules``, one bit per rule of ``RULES``.

    Null, empty and white-space texts measure 0 and fail the length rule.
    Rows that repeat an id each have a row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), measured(F.col(text_col)).alias("_m"))
    return rows.select("doc_id", "_m.*").withColumn("failed_rules", failures())


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy contributes: documents failing it, and documents that only it rejects.

    Masks are counted first, so the rest works on one row per distinct mask.
    """
    mask = policy_mask(policy)
    counts = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("failed")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit"))
                      for name in POLICIES[policy]])
    return (counts.select("failed", "count", F.inline(rules))
            .groupBy("rule").agg(
                F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this_rule")))


def keep_accepted(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that a policy accepts, with their columns unchanged."""
    judged = docs.select(F.struct(*docs.columns).alias("row"), measured(F.col(text_col)).alias("measured"))
    return judged.where(accepted(failures(F.col("measured").getField), policy)).select("row.*")
