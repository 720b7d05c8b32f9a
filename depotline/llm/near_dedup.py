"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation.

A document is its set of word shingles.  Its sketch has one 16-bit register
per bucket of the hash space: the leading-zero count of the bucket's
smallest hash and the ten bits after it.  Documents whose registers agree
throughout a band become candidates, the collision-corrected estimate of
their similarity rules out unlikely pairs, and the full sets decide.

No group of candidates is expanded into all its pairs.  Each bucket first
proposes one pivot for everybody else in it, and confirmed links merge their
documents into components.  Where a bucket still has several components,
sketches are compared in blocks to find the components that lie close
together, and only within such a cluster are further documents compared in
full.  Blocks report the links that join components, not all they find.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.llm.components import connected_components
from depotline.llm.words import BASE, Words, mix, slices
from depotline.llm.workspace import Workspace

REGISTERS = 256
BUCKET_BITS = 8
MANTISSA_BITS = 10
BAND_ROWS = 6
BANDS = REGISTERS // BAND_ROWS
#: Standard deviations below the threshold down to which an estimate still leads to an exact comparison.
MARGIN = 5.5
#: Documents of one bucket that are compared with each other at once.
BLOCK = 1024
PIVOT_ROUNDS = 2

EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * BASE)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted 64-bit hashes of its distinct shingles, A-Z in lower case.

    A text of fewer than ``size`` words is one shingle; without words its set is empty.
    """
    for part in slices(texts):
        words = Words(part, lower=True)
        hashes = words.word_hashes()
        runs, run_ends = words.windows(size, hashes)
        for low, high, run_end in zip(words.first[:-1], words.first[1:], run_ends, strict=True):
            if high - low >= size:
                yield np.unique(runs[low:run_end])
            elif high > low:
                yield mix(np.bitwise_xor.reduce(mix(hashes[low:high] + SEEDS[:high - low]), keepdims=True))
            else:
                yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a non-empty sorted set.

    A bucket that no shingle falls into takes its value from all shingles,
    hashed once more for that bucket, so every register of two sets agrees
    with a chance equal to their similarity, however small they are.
    """
    at = np.searchsorted(shingles, EDGES)
    filled = np.append(at[1:], len(shingles)) > at
    least = np.empty(REGISTERS, np.uint64)
    least[filled] = shingles[at[filled]] << np.uint64(BUCKET_BITS)
    for some in np.array_split(np.flatnonzero(~filled), 1 + len(shingles) // 4096):
        if len(some):
            least[some] = mix(shingles[:, None] ^ SEEDS[some]).min(axis=0)
    return compress(least)


def compress(values: np.ndarray) -> np.ndarray:
    """Leading zeros (6 bits) and the mantissa after the first one bit."""
    exponent = np.frexp(values.astype(np.float64))[1]
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint64)
    mantissa = (values << np.minimum(zeros + np.uint64(1), np.uint64(63))) >> np.uint64(64 - MANTISSA_BITS)
    return ((zeros << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16)


def chance_agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How often registers of two unrelated sets of ``a`` and ``b`` shingles agree.

    A register's smallest hash falls off exponentially, with a rate of the
    shingles per bucket; the chance is summed over all leading-zero counts.
    """
    a, b = np.maximum(a / REGISTERS, 1.0), np.maximum(b / REGISTERS, 1.0)
    top = 2.0 ** -np.arange(0, 40)
    rate = (a + b)[..., None]
    within = np.exp(-rate * top / 2) - np.exp(-rate * top)
    return ((a * b / (a + b))[..., None] * within * top / 2 ** (MANTISSA_BITS + 1)).sum(axis=-1)


def estimate(agreeing: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of two sets from the number of equal registers, corrected for chance."""
    chance = chance_agreement(a, b)
    return (agreeing / REGISTERS - chance) / (1 - chance)


def lowest_estimate(similarity: float) -> float:
    return similarity - MARGIN * (similarity * (1 - similarity) / REGISTERS) ** 0.5


def _sketches(size: int):
    schema = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.BinaryType()),
                           T.StructField("registers", T.BinaryType())])

    @F.arrow_udf(schema)
    def sketched(texts: pa.Array) -> pa.Array:
        counts, digests, registers = [], [], []
        for shingles in shingle_sets(texts, size):
            counts.append(len(shingles))
            some = len(shingles) > 0
            digests.append(np.array([np.add.reduce(mix(shingles)), np.bitwise_xor.reduce(mix(shingles + BASE))]).tobytes() if some else None)
            registers.append(sketch(shingles).tobytes() if some else None)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(registers, pa.binary())],
                                          ["n_shingles", "digest", "registers"])

    return sketched


def reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` of their union; empty sets share nothing."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or not len(a):
        return False
    both = int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _similar(size: int, percent: int):
    @F.arrow_udf(T.BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(left, size), shingle_sets(right, size), strict=True):
            out.append(reaches(a, b, percent))
        return pa.array(out, pa.bool_())

    return similar


def _likely(similarity: float):
    least = lowest_estimate(similarity)

    @F.arrow_udf(T.BooleanType())
    def likely(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint16).reshape(-1, REGISTERS) for x in (left, right))
        sizes = [x.to_numpy(zero_copy_only=False).astype(float) for x in (n_left, n_right)]
        return pa.array(estimate((a == b).sum(axis=1), *sizes) >= least)

    return likely


def _near_others(table: pa.Table, similarity: float) -> Generator[tuple[int, int], bool, None]:
    """Row pairs of two blocks that belong to different components and may be similar, likeliest first for each row.

    The caller sends back whether to join the pair's components, which spares
    all further pairs between them.
    """
    least = lowest_estimate(similarity)
    root = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
    sizes, home = table["n_shingles"].to_numpy().astype(float), table["home"].to_numpy()
    within_block = table["i"][0] == table["j"][0]
    for k in range(len(root)):
        others = k + 1 + np.flatnonzero((root[k + 1:] != root[k]) & (within_block | (home[k + 1:] != home[k])))
        if not len(others):
            continue
        likeness = estimate((registers[others] == registers[k]).sum(axis=1), np.full(len(others), sizes[k]), sizes[others])
        for other in others[np.argsort(-likeness)][:np.count_nonzero(likeness >= least)]:
            if root[other] != root[k] and (yield k, int(other)):
                root[root == root[other]] = root[k]


def _close_components(similarity: float) -> Callable[[pa.Table], pa.Table]:
    """Pairs of components that hold a likely pair, enough of them to connect all that do."""

    def compare(table: pa.Table) -> pa.Table:
        pairs, found = _near_others(table, similarity), []
        pair = next(pairs, None)
        while pair:
            found.append(pair)
            pair = _answer(pairs, True)
        return _columns(table["component"], found)

    return compare


def _confirmed_links(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Similar documents of different components, enough of them to connect all that are linked."""

    def compare(table: pa.Table) -> pa.Table:
        pairs, found = _near_others(table, percent / 100), []
        sets = list(shingle_sets(table["text"].combine_chunks(), size))
        pair = next(pairs, None)
        while pair:
            linked = reaches(sets[pair[0]], sets[pair[1]], percent)
            if linked:
                found.append(pair)
            pair = _answer(pairs, linked)
        return _columns(table["id"], found)

    return compare


def _answer(pairs: Generator[tuple[int, int], bool, None], joined: bool) -> tuple[int, int] | None:
    try:
        return pairs.send(joined)
    except StopIteration:
        return None


def _columns(values: pa.ChunkedArray, pairs: list[tuple[int, int]]) -> pa.Table:
    at = np.array(pairs, np.int64).reshape(-1, 2)
    values = values.to_numpy()
    return pa.table({"a": values[at].min(axis=1), "b": values[at].max(axis=1)}) if len(at) else pa.table(
        {"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Deal the members of each group to blocks by id and repeat each member for every pair of blocks it is in.

    A pair (``i``, ``j``) holds about two blocks, whatever the size of its group.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    return (members.join(sizes, group).withColumn("home", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("home", "other"), "j": F.greatest("home", "other")}).drop("other", "blocks"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of each document.

    Two documents are linked when the sets of their word shingles share at
    least ``percent`` of their union; groups are what links connect.  Returns
    one row per row of ``docs`` with an integer id: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether it is that document).  Texts of fewer words than a
    shingle count as one shingle.  Null texts and texts without words are
    linked with nothing.  Rows without an id are returned as kept, with no
    component.  Rows that repeat an id and text share their group.

    Every link with at least the stated similarity is found but for a chance
    of about 3 in a million at the threshold itself, less above it.
    """
    work = Workspace(docs.sparkSession, "near-duplicates")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = work.save(rows.select("id", _sketches(shingle_words)(F.col("text")).alias("s")).select("id", "s.*"), "sketches")

    usable = sketched.where("id is not null and digest is not null")
    sets = usable.groupBy("n_shingles", "digest")
    heads = work.save(sets.agg(F.min_by(F.struct("id", "registers"), "id").alias("head"))
                      .select("head.*", "n_shingles", "digest"), "heads")
    copies = work.save(usable.select("id", "n_shingles", "digest")
                       .join(heads.select(F.col("id").alias("head"), "n_shingles", "digest"), ["n_shingles", "digest"])
                       .where("id <> head").select("id", "head"), "copies")

    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda k: F.xxhash64(k, F.substring(F.col("registers"), k * (2 * BAND_ROWS) + 1, F.lit(2 * BAND_ROWS))))
    members = heads.select("id", F.explode(keys).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = work.save(members.join(shared, "bucket"), "members")
    texts = work.save(rows.join(members.select("id").distinct(), "id").dropDuplicates(["id"]), "texts")

    likely, similar = _likely(percent / 100), _similar(shingle_words, percent)
    side = heads.select("id", "registers", "n_shingles")
    left = side.select(*[F.col(c).alias(c2) for c, c2 in (("id", "a"), ("registers", "ra"), ("n_shingles", "na"))])
    right = side.select(*[F.col(c).alias(c2) for c, c2 in (("id", "b"), ("registers", "rb"), ("n_shingles", "nb"))])

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) whose full shingle sets are similar."""
        with_left = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        with_both = with_left.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        return work.save(with_both.where(similar(F.col("text_a"), F.col("text_b"))).select("a", "b"), name)

    links, components = None, heads.select("id", F.col("id").alias("component")).limit(0)
    for turn in range(PIVOT_ROUNDS + 1):
        placed = work.save(members.join(components, "id", "left")
                           .select("id", "bucket", F.coalesce("component", "id").alias("component")), f"placed-{turn}")
        buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                               F.min_by("id", F.struct(F.xxhash64("component", F.lit(turn)), "id")).alias("pivot"))
        buckets = work.save(buckets.where("low < high").select("bucket", "pivot"), f"buckets-{turn}")
        if buckets.isEmpty():
            break
        if turn < PIVOT_ROUNDS:
            pairs = (placed.join(buckets, "bucket").where("id <> pivot")
                     .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())
            pairs = pairs.join(left, "a").join(right, "b").where(likely(*[F.col(c) for c in ("ra", "rb", "na", "nb")])).select("a", "b")
            found = confirmed(work.save(pairs, f"pairs-{turn}"), f"links-{turn}")
        else:
            close = work.save(_in_blocks(placed.join(buckets.select("bucket"), "bucket"), "bucket").join(side, "id")
                              .groupBy("bucket", "i", "j").applyInArrow(_close_components(percent / 100), "a long, b long").distinct(), "close")
            clusters = connected_components(close, work, "clusters").select(F.col("id").alias("component"), F.col("component").alias("cluster"))
            near = placed.select("id", "component").distinct().join(clusters, "component")
            found = work.save(_in_blocks(near, "cluster").join(side, "id").join(texts, "id")
                              .groupBy("cluster", "i", "j").applyInArrow(_confirmed_links(shingle_words, percent), "a long, b long"), f"links-{turn}")
        links = found if links is None else links.unionAll(found)
        components = connected_components(links, work, f"components-{turn}")

    grouped = copies.join(components, copies["head"] == components["id"], "left").select(
        copies["id"], F.coalesce("component", "head").alias("component")).unionAll(components)
    grouped = grouped.groupBy(F.col("id").alias("_id")).agg(F.min("component").alias("component"))
    return (sketched.join(grouped, sketched.id == grouped._id, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id.

    Rows without an id stay, as do rows that repeat the id of a kept document.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, percent)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")
