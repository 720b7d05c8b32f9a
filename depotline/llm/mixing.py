"""Mixing sources to target weights by iterative proportional fitting, then calibrated sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.workspace import Workspace

#: Below 1, shares of large sources and languages shrink and those of small ones grow.
SMOOTHING = 0.9
SWEEPS = 8
#: Share of all tokens in cells that may fall short of their wanted weight, because they are taken whole.
SCARCE = 0.1


def token_count(text: Column) -> Column:
    """Tokens of a text, estimated as a quarter of its UTF-8 bytes, and at least 1; null is 1."""
    return F.greatest(F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4), F.lit(1)).cast("long")


def topic(text: Column) -> Column:
    """What kind of writing a text is, told from its layout and length: the topic to balance where none is labelled."""
    length = F.coalesce(F.length(text), F.lit(0))
    return (F.when(F.contains(text, F.lit(" | ")), "tables")
            .when(F.contains(text, F.lit("icensed under")) | F.contains(text, F.lit("ights reserved")), "notices")
            .when(F.contains(text, F.lit("@")), "contacts")
            .when(length < 1000, "notes").when(length < 10000, "articles").otherwise("books"))


def _shares(value: Column, total: Column, given: Mapping[str, float] | None, smoothing: float) -> Column:
    """Unscaled target weight of one value of a dimension: as given, else its own total, smoothed."""
    if given is None:
        return F.pow(total, F.lit(smoothing))
    weights = F.create_map(*[F.lit(x) for pair in given.items() for x in pair])
    return F.coalesce(F.element_at(weights, value), F.lit(0.0))


def rake(cells: DataFrame, dimensions: Sequence[str], targets: Mapping[str, Mapping[str, float]] | None = None,
         smoothing: float = SMOOTHING, sweeps: int = SWEEPS, size: float | None = None) -> DataFrame:
    """Weights for a table of cells so that its marginal totals meet the target shares.

    ``cells`` has one row per combination of the dimensions' values, with its
    ``tokens``.  Each sweep scales all cells of every value of one dimension
    to the value's target, one dimension after the other.  Adds ``weight``:
    the tokens that the mix wants from the cell, up to one factor that all
    cells share.  A value with target 0, or one that given ``targets`` omit,
    gets weight 0.

    With ``size``, the mix has that many tokens and weights are in tokens,
    starting from the column ``start``.  A cell then gives no more than it has,
    and the other cells of its values make up for it.
    """
    out, have = cells, F.col("tokens").cast("double")
    for d in dimensions:
        given = (targets or {}).get(d)
        wanted = _shares(F.col(d), F.sum("tokens").over(Window.partitionBy(d)).cast("double"), given, smoothing)
        if size:
            values = cells.groupBy(d).agg(F.sum("tokens").cast("double").alias("n"))
            wanted = wanted * size / (values.agg(F.sum(_shares(F.col(d), F.col("n"), given, smoothing))).first()[0] or 1.0)
        out = out.withColumn(f"_target_{d}", wanted)
    out = out.withColumn("weight", F.least("start", have) if size else have)
    full = F.col("weight") >= have if size else F.lit(False)
    for _ in range(sweeps):
        for d in dimensions:
            value = Window.partitionBy(d)
            fixed = F.sum(F.when(full, F.col("weight")).otherwise(0.0)).over(value)
            free = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(value)
            scaled = F.when(free > 0, F.col("weight") * F.greatest(F.col(f"_target_{d}") - fixed, F.lit(0.0)) / free).otherwise(0.0)
            out = out.withColumn("weight", F.when(full, F.col("weight")).otherwise(F.least(scaled, have) if size else scaled))
    return out.select(*cells.columns, "weight")


def calibrated(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, id_col: str = "doc_id",
               text_col: str = "text", smoothing: float = SMOOTHING, seed: int = 17) -> DataFrame:
    """``docs`` with each document's chance of being sampled, and whether it is.

    Adds ``_source``, ``_lang``, ``_topic`` (null counts as the value
    ``unknown``), ``_tokens``, ``_probability`` and ``_sampled``.  A chance is
    the wanted tokens of the document's cell by those it has.  The mix is as
    large as can be while cells with at most ``SCARCE`` of all tokens would need
    more than they have; those are taken whole, the weights of the others are
    raked again around them, and no document is repeated.  The draw is a
    hash of the id, so it is the same in every run and for rows that repeat
    an id; rows without an id draw by their text.
    """
    work = Workspace(docs.sparkSession, "mixing")
    text, unknown = F.col(text_col), F.lit("unknown")
    facts = docs.withColumns({"_source": F.coalesce("source", unknown), "_lang": F.coalesce("lang", unknown),
                              "_topic": topic(text), "_tokens": token_count(text)})
    dimensions = ["_source", "_lang", "_topic"]
    cells = work.save(facts.groupBy(*dimensions).agg(F.sum("_tokens").alias("tokens")), "cells")
    named = {f"_{d}": shares for d, shares in (targets or {}).items()}
    first = work.save(rake(cells, dimensions, named, smoothing).withColumnRenamed("weight", "start"), "raked")
    ratio = F.col("start") / F.col("tokens")
    whole, total = first.where(ratio > 0).agg(F.percentile(ratio, 1 - SCARCE, F.col("tokens")), F.sum("start")).first()
    first = first.withColumn("start", F.col("start") / (whole or 1.0))
    again = work.save(rake(first, dimensions, named, smoothing, size=(total or 1.0) / (whole or 1.0)), "raked-again")
    raked = again.select(*dimensions, F.least(F.col("weight") / F.col("tokens"), F.lit(1.0)).alias("_probability"))
    draw = F.pmod(F.coalesce(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(0)), F.lit(1 << 30)) / F.lit(1 << 30)
    by_text = F.pmod(F.xxhash64(text, F.lit(seed)), F.lit(1 << 30)) / F.lit(1 << 30)
    return (facts.join(raked, dimensions)
            .withColumn("_sampled", F.when(F.col(id_col).isNull(), by_text).otherwise(draw) < F.col("_probability")))


def sample_mix(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None, id_col: str = "doc_id",
               text_col: str = "text", smoothing: float = SMOOTHING) -> DataFrame:
    """The sampled rows of ``docs`` with their columns unchanged; see :func:`calibrated`."""
    needed = [F.col(c) for c in dict.fromkeys([id_col, text_col, "source", "lang"])]
    rows = docs.select(F.struct(*docs.columns).alias("row"), *needed)
    return calibrated(rows, targets, id_col, text_col, smoothing).where("_sampled").select("row.*")
