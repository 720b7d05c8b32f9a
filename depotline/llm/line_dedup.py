"""Lines that recur across documents, found by a log-template tree of fixed depth.

A line's path through the tree is its number of tokens, its leading tokens
and the rest of its tokens, with variable fields generalised: tokens with a
digit always, and one section of the line at a time.  Lines that end at the same leaf
follow one template, whatever stands in the open section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.words import BASE, Words, mix, slices
from depotline.llm.workspace import Workspace

LEADING_TOKENS = 2
SECTIONS = 4
#: Tokens that a line needs before a whole section of it may vary.
LEAST_TO_GENERALISE = 8
#: Documents in which a template must occur for its lines to be dropped.
RECURRING = 10

VARIABLE = np.uint64(1)
OPEN_SECTION = mix(np.arange(1, SECTIONS + 1, dtype=np.uint64) * BASE)


def leaves(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the number of each line that has a token, and its leaves.

    The first leaf keeps every token; the others leave one section open and
    are 0 for short lines.
    """
    for part in slices(texts):
        words = Words(part)
        digits = np.concatenate([[0], np.cumsum((words.data >= 48) & (words.data <= 57))])
        variable = digits[words.ends] > digits[words.starts]
        tokens = np.where(variable, VARIABLE, words.word_hashes())
        breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
        line = breaks[words.starts] if len(tokens) else np.zeros(0, np.int64)
        text = np.repeat(np.arange(len(part)), np.diff(words.first))
        new = np.ones(len(tokens), bool)
        new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(new)
        count = np.diff(np.append(heads, len(tokens)))
        place = np.arange(len(tokens)) - np.repeat(heads, count)
        size = np.repeat(count, count)
        section = np.where(place < LEADING_TOKENS, -1, (place - LEADING_TOKENS) * SECTIONS // np.maximum(size - LEADING_TOKENS, 1))
        value = mix(tokens + (place + 1).astype(np.uint64) * BASE)
        found = np.zeros((len(heads), SECTIONS + 1), np.uint64)
        if len(heads):
            whole = np.add.reduceat(value, heads)
            found[:, 0] = mix(whole + count.astype(np.uint64))
            for k in range(SECTIONS):
                fixed = whole - np.add.reduceat(np.where(section == k, value, np.uint64(0)), heads)
                found[:, k + 1] = np.where(count >= LEAST_TO_GENERALISE, mix(fixed + count.astype(np.uint64) + OPEN_SECTION[k]), 0)
        first_line = np.searchsorted(text[heads], np.arange(len(part) + 1)) if len(heads) else np.zeros(len(part) + 1, np.int64)
        offset = breaks[words.bounds[:-1]]
        for k, (low, high) in enumerate(zip(first_line[:-1], first_line[1:], strict=True)):
            yield line[heads[low:high]] - offset[k], found[low:high]


def _leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lines, found = [], [], []
        for doc_id, (line, leaf) in zip(batch.column(0).to_pylist(), leaves(batch.column(1)), strict=True):
            at, which = np.nonzero(leaf)
            ids.append(np.full(len(at), doc_id, np.int64))
            lines.append(line[at])
            found.append(leaf[at, which].view(np.int64))
        columns = [np.concatenate(x or [np.zeros(0)]).astype(np.int64) for x in (ids, lines, found)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "line", "leaf"])


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recurring: int = RECURRING) -> DataFrame:
    """Documents without the lines whose template occurs in at least ``recurring`` documents.

    The document with the smallest id keeps a template's lines, so that no
    text vanishes from the corpus altogether.  Returns one row per row of
    ``docs``: ``doc_id``, ``text`` (the remaining lines in order), ``n_lines``
    and ``n_dropped``.  Empty lines are never dropped; null texts stay null,
    with no lines.  Rows without an id stay whole and count for no template.
    """
    work = Workspace(docs.sparkSession, "line-dedup")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = work.save(rows.where("id is not null").mapInArrow(_leaf_rows, "id long, line long, leaf long"), "leaves")
    # A document counts once per leaf: lines are summed up within each document first.
    templates = (found.groupBy("leaf", "id").agg(F.lit(1).alias("one")).groupBy("leaf")
                 .agg(F.count("one").alias("n"), F.min("id").alias("first_id")).where(F.col("n") >= recurring))
    templates = work.save(templates.select("leaf", "first_id"), "templates")
    dropped = (found.join(templates, "leaf").where("id <> first_id").groupBy(F.col("id").alias("_id"))
               .agg(F.collect_set("line").alias("_dropped")))
    lines = F.split("text", "\n")
    gone = F.coalesce("_dropped", F.array().cast("array<bigint>"))
    kept = F.filter(lines, lambda _, k: ~F.array_contains(gone, k.cast("long")))
    return (rows.join(dropped, rows.id == dropped._id, "left")
            .select(F.col("id").alias("doc_id"), F.when(F.col("text").isNotNull(), F.array_join(kept, "\n")).alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped")))
