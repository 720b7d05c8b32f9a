"""Exact duplicates by distributed radix partitioning, leading characters first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.workspace import Workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits of the filter that keeps unique texts out of the shuffle: 8 MB for every executor, whatever the corpus size.
FILTER_BITS = 2**26


def normalised(text: Column) -> Column:
    """A text with A-Z in lower case; other letters keep their case."""
    return F.translate(text, UPPER, LOWER)


def possible_members(digits: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``digits`` without most of the rows that belong to none of ``groups``.

    Every group sets one bit; rows whose bit is unset have no group.  Rows of
    different keys may share a bit, so the exact join must follow.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1
    bucket, position = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot).cast("int")
    bits = groups.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(position, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (digits.withColumn("bucket", bucket).join(F.broadcast(bits), "bucket")
            .where(F.getbit(byte, position % 8) == 1).select(*digits.columns))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     first_digit: int = 32, growth: int = 16) -> DataFrame:
    """Groups of documents whose whole texts are equal but for the case of A-Z.

    Documents are split by length and their first characters, each group by
    its next characters, and so on, every step ``growth`` times as wide,
    until a group has one document or its texts have ended.  Texts are
    compared in full; no digest stands in for them.  Every step counts groups
    before the shuffle, so a group may hold any share of the corpus, and only
    documents that still have a companion take their text to the next step.

    Ids must be unique.  Returns one row per document that has an equal:
    ``id``, ``keep_id`` (the group's largest id) and ``group_size``.  All other
    documents are unique.  Null texts count as empty.  Rows without an id are
    left out: nothing can name them.
    """
    work = Workspace(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col(text_col), F.lit(""))
    active = (docs.where(F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.lit(0).alias("branch"), F.length(text).alias("size"), text.alias("rest")))
    keys = ["branch", "size", "digit"]
    end, width, step, ended = first_digit, first_digit, 0, []
    while True:
        # A text is cut before the shuffle, so that no character travels both in the digit and in the rest.
        digits = active.select("id", "branch", "size", normalised(F.substring("rest", 1, width)).alias("digit"),
                               F.substring("rest", width + 1, 2**31 - 1).alias("rest"))
        groups = work.save(
            digits.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("group_size"), F.min("id").alias("first_id"), F.max("id").alias("keep_id"))
            .where("group_size > 1"), f"groups-{step}")
        members = work.save(
            possible_members(digits, groups, keys).join(groups, keys)
            .select("id", "keep_id", "group_size", F.col("first_id").alias("branch"), "size", "rest"), f"members-{step}")
        work.discard(f"groups-{step}")
        ended.append(members.where(F.col("size") <= end).select("id", "keep_id", "group_size"))
        active = members.where(F.col("size") > end).select("id", "branch", "size", "rest")
        if active.isEmpty():
            break
        width *= growth
        end, step = end + width, step + 1
    return reduce(DataFrame.unionAll, ended)


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, Column]:
    """The rows of ``docs`` as a struct ``row`` with a key ``own``, the groups of these keys, and the id of the row that stays.

    Where ids repeat, rows are numbered in a written table, so that each can be told from the others.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("own"), F.col(text_col).alias("text"))
    repeated = not rows.where("own is not null").groupBy("own").count().where("count > 1").isEmpty()
    if repeated:
        numbered = F.when(F.col("own").isNotNull(), F.struct("own", F.monotonically_increasing_id().alias("nth")))
        rows = Workspace(docs.sparkSession, "numbered").save(rows.withColumn("own", numbered), "rows")
    return rows, exact_duplicates(rows, "own", "text"), F.col("keep_id.own") if repeated else F.col("keep_id")


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id``, ``group_size``, ``kept`` and the normalised text's SHA-256.

    Of equal texts the row with the largest id stays; of rows that share that
    id too, one of them.  A row without an id is kept, in a group of its own.
    """
    rows, groups, keep_id = _grouped(docs, id_col, text_col)
    # Digests are taken before the join, so that no text is shuffled for it.
    rows = rows.select("own", F.col("row").getField(id_col).alias("doc_id"), F.sha2(normalised(F.coalesce("text", F.lit(""))), 256).alias("text_sha256"))
    return rows.join(groups, rows.own == groups.id, "left").select(
        "doc_id", F.coalesce(keep_id, "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("own") == F.col("keep_id"), F.lit(True)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, chosen as :func:`mark_exact_duplicates` does."""
    rows, groups, _ = _grouped(docs, id_col, text_col)
    rows = rows.select("own", "row")
    return rows.join(groups, rows.own == groups.id, "left").where("coalesce(own = keep_id, true)").select("row.*")
