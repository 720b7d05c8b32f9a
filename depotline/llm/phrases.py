"""Collocations: phrases whose words keep together, counted on a weighted de Bruijn graph.

Runs of three words are the graph's nodes, and each run of four words is an
edge from its first three words to its last three, weighted by how often it
occurs.  Only edges are counted in the texts.  What occurs less often than
asked for ends an edge early, as the end of a piece of text does.  All
shorter counts follow from the edges: a phrase occurs as often as the edges
that begin with it, the early ends included.

Texts are read three times.  The first two only count hashes, first of words
and pairs, then of longer runs of frequent ones, to learn which can matter;
the third counts the edges that are left by their words, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotline.llm.words import BASE, LOWER, Words, mix, slices, text_bytes
from depotline.llm.workspace import Workspace

LONGEST = 4
LEAST_COUNT = 30
REPORTED = 2000
SCALE = 2_000_000
UNKNOWN = "und"
#: Bits that remember which runs of words are frequent: 16 MB for every task, whatever the corpus size.
#: Where frequent runs outnumber them, more edges are counted in vain; results stay the same.
FILTER_BITS = 2**27
#: Distinct hashes that a task gathers before it passes them on.
GATHERED = 2**19
COUNTED_AT_ONCE = 2**15
SLICE_BYTES = 2**20
PIECE_END = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])


class Pieces(Words):
    """Words of a column of texts that end at spaces, tabs and the ends of pieces."""

    def __init__(self, texts: pa.Array):
        data, self.bounds = text_bytes(texts)
        self.data = LOWER[data]
        between = PIECE_END[self.data] | (self.data == 32) | (self.data == 9)
        edges = np.zeros(len(self.data) + 1, bool)
        edges[self.bounds] = True
        inside = ~between
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edges[1:-1]
        stops[:-1] &= ~inside[1:] | edges[1:-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self._sums = None
        # A word is followed in its piece unless a piece or text ends before the next one.
        cuts = np.cumsum(PIECE_END[self.data])
        text = np.searchsorted(self.bounds, self.starts, "right")
        self.followed = np.zeros(len(self.starts), bool)
        if len(self.starts):
            self.followed[:-1] = (cuts[self.starts[1:]] == cuts[self.starts[:-1]]) & (text[1:] == text[:-1])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.uint64, Pieces]]:
    """Texts of one language at a time, with a number that tells its hashes from those of others.

    A batch is cut into slices before languages are set apart, so it is never copied as a whole.
    """
    for batch in batches:
        langs, low = batch.column(0), 0
        for part in slices(batch.column(1), SLICE_BYTES):
            own_langs, low = langs.slice(low, len(part)), low + len(part)
            for lang in own_langs.unique().to_pylist():
                own = mix(np.frombuffer(lang.encode().ljust(8, b"\0")[:8], np.uint64))[0] + np.uint64(len(lang))
                yield lang, own, Pieces(part.filter(pc.equal(own_langs, lang)))
        # Workers serve many tasks; what a batch needed is given back before the next one.
        del batch, langs, part, own_langs
        pa.default_memory_pool().release_unused()


def _runs(pieces: Pieces, own: np.uint64) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashes of the runs of one to four words that begin at each word, and whether they lie within a piece."""
    words = mix(pieces.word_hashes() + own)
    hashes, whole = [words], [np.ones(len(words), bool)]
    for k in range(1, LONGEST):
        longer, inside = np.zeros_like(words), np.zeros(len(words), bool)
        longer[:-k] = mix(hashes[-1][:-k] * BASE + words[k:])
        inside[:-k] = whole[-1][:-k] & pieces.followed[k - 1:-1]
        hashes.append(longer)
        whole.append(inside)
    return hashes, whole


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
    values, at = np.unique(np.concatenate(keys), return_inverse=True)
    return pa.record_batch([values.view(np.int64), np.bincount(at, np.concatenate(counts), len(values)).astype(np.int64)], ["run", "n"])


def _count_hashes(sizes: tuple[int, ...], frequent):
    """Counts of the hashes of runs of these ``sizes``, if all shorter runs of ``frequent`` hashes allow them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []
        for _, own, pieces in _by_language(batches):
            hashes, whole = _runs(pieces, own)
            known = _holds(np.frombuffer(frequent.value, np.uint8), hashes[sizes[0] - 2]) if frequent else None
            for size in sizes:
                possible = whole[size - 1]
                for k in range(size - sizes[0] + 2 if frequent else 0):
                    possible[:len(possible) - k] &= known[k:]
                values, n = np.unique(hashes[size - 1][possible], return_counts=True)
                keys.append(values)
                counts.append(n)
            if sum(map(len, keys)) > GATHERED:
                yield _summed(keys, counts)
                keys, counts = [], []
        if keys:
            yield _summed(keys, counts)

    return count


def _frequent_runs(texts: DataFrame, least: int):
    """One bit for each hash of a run of words that occurs often enough; longer runs are counted only where shorter ones do."""
    bits, frequent = np.zeros(FILTER_BITS // 8, np.uint8), None
    slot = F.pmod(F.col("run"), F.lit(FILTER_BITS)) + 1
    for sizes in ((1, 2), (3, 4)):
        counted = texts.mapInArrow(_count_hashes(sizes, frequent), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
        filled = counted.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        for row in filled.collect():
            own = np.frombuffer(row["bits"], np.uint8)
            bits[(row["bucket"] - 1) * len(own):row["bucket"] * len(own)] |= own
        if frequent:
            frequent.destroy()
        frequent = texts.sparkSession.sparkContext.broadcast(bits.tobytes())
    return frequent


def _holds(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    slot = runs.view(np.int64) % FILTER_BITS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def _edges(frequent):
    """Edges of each slice of texts with their counts; the empty edge counts all words."""

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(frequent.value, np.uint8)
        for lang, own, pieces in _by_language(batches):
            reach, further = np.zeros(len(pieces.starts), np.int64), True
            for run, whole in zip(*_runs(pieces, own), strict=True):
                further = further & whole & _holds(bits, run)
                reach += further
            yield pa.record_batch([[lang], [""], [len(reach)]], ["lang", "phrase", "n"])
            at = np.flatnonzero(reach)
            for low in range(0, len(at), COUNTED_AT_ONCE):
                some = at[low:low + COUNTED_AT_ONCE]
                counted = _count_phrases(pieces, some, reach[some])
                yield pa.record_batch([pa.array([lang] * len(counted), pa.string()), counted.field("values"), counted.field("counts")],
                                      ["lang", "phrase", "n"])

    return edges


def _count_phrases(pieces: Pieces, at: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    """How often each run of words occurs; runs are given by first word and size and joined by single spaces."""
    lengths = pieces.ends - pieces.starts
    spaced = np.cumsum(lengths + 1)
    begins = spaced - lengths - 1
    text = np.full(spaced[-1] if len(spaced) else 0, 32, np.uint8)
    text[np.repeat(begins - pieces.starts, lengths) + _ranges(pieces.starts, lengths)] = pieces.data[_ranges(pieces.starts, lengths)]
    bytes_of = spaced[at + sizes - 1] - 1 - begins[at]
    runs = text[_ranges(begins[at], bytes_of)]
    offsets = np.append(0, np.cumsum(bytes_of)).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(runs)).value_counts()


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start, as many as its length, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def phrase_graph(docs: DataFrame, work: Workspace, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT) -> DataFrame:
    """Edges of the graph: ``lang``, ``phrase`` (up to four words) and ``n``; the empty phrase counts all words.

    Edges are shorter where a piece ends or where the longer run occurs fewer
    than ``least`` times.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    frequent = _frequent_runs(texts, least)
    counted = texts.mapInArrow(_edges(frequent), "lang string, phrase string, n long")
    edges = work.save(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "edges")
    frequent.destroy()
    return edges


def passages(phrases: DataFrame, work: Workspace) -> DataFrame:
    """Unary paths of the graph, compacted: edges that always follow one another make one passage.

    ``phrases`` has ``lang``, ``words`` and ``f`` for all frequent phrases.  An
    edge leads on to the next one when the node between them occurs exactly as
    often as both.  Returns per edge: ``lang``, ``words``, ``passage`` (the
    last edge of its passage) and ``passage_words`` (the passage's length).
    """
    edges = phrases.where(F.size("words") == LONGEST).select("lang", "words", "f")
    node = F.slice("words", 2, LONGEST - 1)
    inner = phrases.where(F.size("words") == LONGEST - 1).select("lang", F.col("words").alias("node"), "f")
    begin = edges.select("lang", F.slice("words", 1, LONGEST - 1).alias("node"), "f", F.col("words").alias("next"))
    follows = edges.withColumn("node", node).join(inner, ["lang", "node", "f"]).join(begin, ["lang", "node", "f"])
    # Each step doubles how far an edge sees ahead.
    ahead = work.save(edges.join(follows.select("lang", "words", "next"), ["lang", "words"], "left")
                      .select("lang", "words", F.coalesce("next", "words").alias("last"), F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("steps")), "ahead-0")
    turn = 0
    while True:
        turn += 1
        beyond = ahead.where("steps > 0").select("lang", F.col("words").alias("last"), F.col("last").alias("further"), F.col("steps").alias("more"))
        seen = work.save(ahead.join(beyond, ["lang", "last"], "left").select(
            "lang", "words", F.coalesce("further", "last").alias("last"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("more").isNotNull().alias("moved")), f"ahead-{turn}")
        work.discard(f"ahead-{turn - 1}")
        ahead = seen.drop("moved")
        if seen.where("moved").isEmpty():
            break
    length = ahead.groupBy("lang", "last").agg((F.max("steps") + LONGEST).alias("passage_words"))
    return ahead.join(length, ["lang", "last"]).select("lang", "words", F.array_join("last", " ").alias("passage"), "passage_words")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST_COUNT, most: int = REPORTED,
                 within: int = 80) -> DataFrame:
    """Each language's ``most`` phrases of two to four words that keep together best.

    Texts are split at punctuation and line ends, words at spaces and tabs,
    with A-Z in lower case.  A phrase must occur ``least`` times.  It is cut in
    two where that scores lowest: twice its count over the summed counts of
    both parts, in millionths.  Phrases that lie within a longer frequent one
    in ``within`` percent of their occurrences are left out.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and
    ``r`` of both parts, the language's word count ``n``, ``score``, and
    ``passage_words``: how many words the fixed passage has that a phrase of
    four words belongs to, four if it stands alone.  Null texts count as
    empty, null languages as ``und``.
    """
    work = Workspace(docs.sparkSession, "collocations")
    edges = phrase_graph(docs, work, text_col, lang_col, least)
    words = F.split("phrase", " ")
    begun = edges.where("phrase <> ''").select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(words)), lambda k: F.slice(words, 1, k))).alias("words"))
    phrases = work.save(begun.groupBy("lang", "words").agg(F.sum("n").alias("f")).where(F.col("f") >= least), "phrases")

    longer = phrases.where(F.size("words") > 2)
    inside = longer.select("lang", "f", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda k: F.transform(F.sequence(F.lit(1), F.size("words") - k + 1), lambda at: F.slice("words", at, k))))).alias("words"))
    cover = inside.groupBy("lang", "words").agg(F.max("f").alias("cover"))
    kept = phrases.where(F.size("words") > 1).join(cover, ["lang", "words"], "left").where(
        F.col("cover").isNull() | (100 * F.col("cover").cast("decimal(20,0)") < within * F.col("f").cast("decimal(20,0)")))

    cuts = kept.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"head": F.slice("words", F.lit(1), F.col("cut")), "rest": F.slice("words", F.col("cut") + 1, F.size("words"))})
    cuts = (cuts.join(phrases.select("lang", F.col("words").alias("head"), F.col("f").alias("l")), ["lang", "head"])
            .join(phrases.select("lang", F.col("words").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.expr(f"(cast(a as decimal(20,0)) * {SCALE}) div (cast(l as decimal(20,0)) + r)")
    lowest = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = (lowest.select("lang", "words", F.array_join("words", " ").alias("phrase"), "a", "best.l", "best.r", "best.score")
           .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most))
    totals = edges.where("phrase = ''").select("lang", F.col("n"))
    return (top.join(totals, "lang").join(passages(phrases, work), ["lang", "words"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage_words"))
