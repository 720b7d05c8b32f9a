"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact integer inner products.  The components of several rows
are made non-negative, placed in separate fields of one wide integer, and
multiplied together: one multiplication per anchor component scores all rows
of the integer, and each field then holds one row's whole product.  Up to 53
bits a wide integer is held in a double, which matrix libraries multiply
fast and, at that size, exactly; wider ones are Python integers.

Anchors are compared with all rows in a grid of blocks of anchors and slices
of rows.  A task streams one slice past one block and keeps only the best
rows of each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.workspace import Workspace

POSITIVES = 5
NEGATIVES = 5
SCALE = 256
ANCHORS_PER_BLOCK = 1024
SLICES = 32
ROWS_AT_ONCE = 2048
EXACT_BITS = 53
FOUND = "anchor_id long, rival long, row_id long, score long"
FOUND_SCHEMA = pa.schema([(c.split()[0], pa.int64()) for c in FOUND.split(", ")])
NO_LIMIT = (-(2**63), 2**63 - 1)


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: one line per anchor, one column per row."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    top = (int(anchors.max()) - low_a) * (int(rows.max()) - low_r) * anchors.shape[1]
    width = max(1, top.bit_length())
    fields = max(1, EXACT_BITS // width)
    exact = np.float64 if width * fields <= EXACT_BITS else object
    a, r = (x.astype(object) if exact is object else x for x in (anchors, rows))
    a, r = a - low_a, r - low_r
    padded = np.zeros((-(-len(r) // fields) * fields, r.shape[1]), r.dtype)
    padded[:len(r)] = r
    places = [1 << (width * k) for k in range(fields)]
    wide = sum(padded[k::fields].astype(exact) * place for k, place in enumerate(places))
    product = a.astype(exact) @ wide.T
    product = product if exact is object else product.astype(np.int64)
    scores = np.empty((len(a), len(padded)), product.dtype)
    for k in range(fields):
        scores[:, k::fields] = (product >> (width * k)) & ((1 << width) - 1)
    # (a + x)(r + y) = ar + x * sum(r) + y * sum(a) + xy, summed over the components.
    shift = low_r * a.sum(axis=1)[:, None] + low_a * r.sum(axis=1)[None, :] + low_a * low_r * a.shape[1]
    return (scores[:, :len(r)] + shift).astype(np.int64)


class Best:
    """The best rows seen so far for each question.

    A question belongs to an anchor and asks for rows of the same label or of
    others, with a score between two limits.  Ties go to the smaller row id.
    """

    def __init__(self, table: pa.Table, same_label: bool, most: int):
        self.anchor_ids, self.rivals = (table[c].to_numpy() for c in ("row_id", "rival"))
        self.labels, self.low, self.high = (table[c].to_numpy() for c in ("label", "low", "high"))
        self.vectors = matrix(table["vector"])
        # Questions of one anchor share its products.
        self.first, self.of = np.unique(self.anchor_ids, return_index=True, return_inverse=True)[1:]
        self.same, self.most = same_label, most
        self.question, self.row, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = self.low.copy()

    def see(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        mine, vectors = aligned(self.vectors[self.first], vectors)
        scores = inner_products(mine, vectors)[self.of]
        fits = (scores >= self.least[:, None]) & (scores <= self.high[:, None]) & ((labels == self.labels[:, None]) == self.same)
        fits &= ids != self.anchor_ids[:, None]
        question, at = np.nonzero(fits)
        question, row = np.append(self.question, question), np.append(self.row, ids[at])
        score = np.append(self.score, scores[fits])
        # ~score falls as the score rises and, unlike -score, never overflows.
        order = np.lexsort((row, ~score, question))
        question, row, score = question[order], row[order], score[order]
        place = np.arange(len(question)) - np.searchsorted(question, question)
        kept = place < self.most
        self.question, self.row, self.score = question[kept], row[kept], score[kept]
        last = place == self.most - 1
        self.least[question[last]] = score[last]

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
            self.anchor_ids[self.question], self.rivals[self.question], self.row, self.score)], schema=FOUND_SCHEMA)


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors as lines; shorter ones end in zeros."""
    vectors = vectors.combine_chunks()
    sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), sizes[0])
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def aligned(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Both with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return [x if x.shape[1] == width else np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b)]


def _search(same_label: bool, most: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, best = None, [], None
        for batch in batches:
            cells, anchors = batch["cell"].to_numpy(), batch["is_anchor"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((cells[1:] != cells[:-1]) | (anchors[1:] != anchors[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(cells)], strict=True):
                if start == end:
                    continue
                if cells[start] != cell:
                    if best:
                        yield best.found()
                    cell, asked, best = cells[start], [], None
                part = pa.Table.from_batches([batch.slice(start, end - start)])
                if anchors[start]:
                    asked.append(part)
                elif asked:
                    best = best or Best(pa.concat_tables(asked), same_label, most)
                    for at in range(0, len(part), ROWS_AT_ONCE):
                        rows = part.slice(at, ROWS_AT_ONCE)
                        best.see(rows["row_id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"]))
        if best:
            yield best.found()

    return search


def _best_rows(questions: DataFrame, rows: DataFrame, blocks: int, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows for each question, with their ``rank``: every block of anchors meets every slice of rows."""
    block = F.pmod(F.xxhash64("row_id"), F.lit(blocks))
    cell = (F.col("block") * SLICES + F.col("slice")).cast("long").alias("cell")
    asked = questions.withColumns({"block": block, "slice": F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)))}).select(
        cell, F.lit(True).alias("is_anchor"), "row_id", "label", "vector", "rival", "low", "high")
    zero = F.lit(0).cast("long")
    offered = rows.withColumns({"slice": F.pmod(F.xxhash64("row_id", F.lit(1)), F.lit(SLICES)),
                                "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}).select(
        cell, F.lit(False).alias("is_anchor"), "row_id", "label", "vector", zero.alias("rival"), zero.alias("low"), zero.alias("high"))
    dealt = asked.unionAll(offered).repartition(blocks * SLICES, "cell").sortWithinPartitions("cell", F.desc("is_anchor"))
    found = dealt.mapInArrow(_search(same_label, most), FOUND)
    best_first = Window.partitionBy("anchor_id", "rival").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   positives: int = POSITIVES, negatives: int = NEGATIVES, percent: int = 80) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the hardest rows of other labels.

    ``anchors`` says which rows are anchors.  Components are cut to whole
    256ths; scores are their inner products, higher ones first, ties by
    smaller id.  A negative scores at most as high as the positive and at
    least ``percent`` of it; a positive of negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows with a null id, label or
    vector, or with a null or non-finite component, take no part.  Shorter
    vectors count as ending in zeros.  Of rows that repeat an id, the one with
    the greatest label, then vector, takes part.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    component = F.col(vector_col)
    sound = ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & component.isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("row_id"),
        F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).alias("row"))
    rows = work.save(rows.groupBy("row_id").agg(F.max("row").alias("row")).select("row_id", "row.*"), "rows")
    asking = rows.where("is_anchor").drop("is_anchor")
    blocks = max(1, math.ceil(asking.count() / ANCHORS_PER_BLOCK))
    low, high = (F.lit(x).cast("long") for x in NO_LIMIT)
    every = asking.withColumns({"rival": F.lit(0).cast("long"), "low": low, "high": high})
    nearest = work.save(_best_rows(every, rows, blocks, True, positives)
                        .select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # The least whole score that reaches the given share of the positive's.
    share = F.ceil(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")
    limits = nearest.select(F.col("anchor_id").alias("row_id"), F.col("positive_id").alias("rival"), share.alias("low"),
                            F.col("positive_score").alias("high")).where("low <= high")
    hardest = _best_rows(asking.join(limits, "row_id"), rows, blocks, False, negatives)
    return hardest.join(nearest.withColumnRenamed("positive_id", "rival"), ["anchor_id", "rival"]).select(
        "anchor_id", F.col("rival").alias("positive_id"), "rank", F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
