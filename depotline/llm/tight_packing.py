"""Packing documents into the fewest training sequences, with proof of how few are possible.

Documents are dealt to partitions of bounded size, and each partition packs
its own by best-fit decreasing.  Dual feasible functions give a lower bound
for the number of sequences that a partition needs; where packing meets it,
no better packing exists and the partition is done.  Partitions with gaps
take their unfilled sequences apart, exchange those documents with each
other, and pack them again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotline.llm.word_ids import WordEncoder
from depotline.llm.workspace import Workspace

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
#: Documents that one task packs at a time.
PARTITION_PIECES = 40_000
EXCHANGES = 6
BATCH_ROWS = 10_000
PIECES = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                    ("length", pa.int64()), ("token_ids", pa.binary())])
PLACES = pa.schema([("key", pa.int64()), ("length", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("loose", pa.bool_())])


def least_sequences(lengths: np.ndarray, size: int) -> int:
    """A lower bound for the number of sequences of ``size`` tokens that pieces of these lengths need.

    A dual feasible function changes lengths so that pieces which fit together
    still do; the changed total then bounds the number of sequences.  Two
    families are tried: one drops pieces below a limit and lets those that
    leave less room than it fill a sequence, the other rounds lengths down to
    multiples of an even share.
    """
    count = np.bincount(lengths, minlength=size + 1).astype(object)
    x = np.arange(size + 1)
    total = sum(int(c) * k for k, c in enumerate(count))
    best = -(-total // size)
    tokens, pieces = np.cumsum(count * x), np.cumsum(count)
    for limit in range(1, size // 2 + 1):
        middle = tokens[size - limit] - tokens[limit - 1]
        best = max(best, pieces[size] - pieces[size - limit] + -(-middle // size))
    for shares in range(1, 33):
        even = (shares + 1) * x % size == 0
        changed = np.where(even, x * shares, (shares + 1) * x // size * size)
        best = max(best, -(-int(np.dot(count, changed)) // (shares * size)))
    return int(best)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the free tokens of each sequence; ``lengths`` must fall."""
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    levels = 0  # Bit r is set while some sequence has r tokens free.
    sequence, offset, free = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    for k, length in enumerate(lengths.tolist()):
        fitting = levels >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                levels ^= 1 << room
        else:
            room, target = size, len(free)
            free.append(size)
        sequence[k], offset[k] = target, size - room
        free[target] = left = room - length
        if left:
            with_room[left].append(target)
            levels |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def _pack_partition(size: int, turn: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        table = pa.Table.from_batches(rows)
        keys, lengths = (table[c].to_numpy() for c in ("key", "length"))
        order = np.lexsort((keys, -lengths))
        keys, lengths = keys[order], lengths[order]
        sequence, offset, free = best_fit_decreasing(lengths, size)
        if len(free) == least_sequences(lengths, size):
            loose = np.arange(len(free)) == np.argmax(free)  # Only what the partition's end left over.
        else:
            loose = free > 0
        ids = (turn << 58) + (TaskContext.get().partitionId() << 32) + sequence
        yield from pa.table([keys, lengths, ids, offset, (loose & (free > 0))[sequence]], schema=PLACES).to_batches(BATCH_ROWS)

    return packed


def pack_lengths(pieces: DataFrame, work: Workspace, size: int = SEQUENCE_TOKENS, most: int = PARTITION_PIECES) -> DataFrame:
    """Place pieces, given as a unique ``key`` and a ``length`` of 1 to ``size``: ``key``, ``sequence_id`` and ``offset``.

    Packing ends when one task has packed all that is loose, or when
    exchanges no longer save a sequence.
    """
    done, loose, before = [], pieces.select("key", "length"), None
    count = loose.count()
    for turn in range(EXCHANGES):
        parts = max(1, math.ceil(count / most))
        # Dealt by a hash of key and turn: neighbours of one turn part in the next.
        dealt = loose.repartition(parts, F.xxhash64("key", F.lit(turn)))
        placed = work.save(dealt.mapInArrow(_pack_partition(size, turn), "key long, length long, sequence_id long, offset long, loose boolean"),
                           f"turn-{turn}")
        left = placed.where("loose").agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if parts == 1 or left[1] < 2 or left[1] == before or turn == EXCHANGES - 1:
            done.append(placed)
            break
        done.append(placed.where("not loose"))
        loose, count, before = placed.where("loose").select("key", "length"), *left
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out.select("key", "sequence_id", "offset")


def pack_tightly(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE_TOKENS,
                 end_id: int = END_OF_TEXT, content: Column | None = None, most: int = PARTITION_PIECES) -> DataFrame:
    """Pieces of all documents, packed into as few sequences of at most ``size`` tokens as can be.

    A document is its tokens and ``end_id``; null and empty texts are that id
    alone.  Only longer documents are cut, into pieces of ``size`` tokens and
    a last one.  Returns per piece: ``doc_id``, ``piece`` (from 0), ``start``
    (tokens of the document before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` in its
    sequence, without gaps.  ``content`` replaces ``token_ids`` by an
    expression over them, such as a checksum, before anything is shuffled.
    Ids of documents may be null or repeat; every row is packed.
    """
    work = Workspace(docs.sparkSession, "tight-packing")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, key, rows = WordEncoder(tokenizer_json), TaskContext.get().partitionId() << 40, []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)), strict=True):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows.append((key, doc_id, start // size, start, len(piece), piece.tobytes()))
                    key += 1
                if len(rows) >= BATCH_ROWS:
                    yield _batch(rows)
                    rows = []
        if rows:
            yield _batch(rows)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = rows.mapInArrow(tokenise, "key long, doc_id long, piece int, start long, length long, token_ids binary")
    pieces = work.save(pieces.select("key", "doc_id", "piece", "start", "length", F.col("token_ids") if content is None else content), "pieces")
    columns = [c for c in pieces.columns if c != "key"]
    places = pack_lengths(pieces.where(F.col("length") < size), work, size, most)
    full = pieces.where(F.col("length") == size).select(*columns, (-1 - F.col("key")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.where(F.col("length") < size).join(places, "key").select(*columns, "sequence_id", "offset").unionAll(full)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), PIECES, strict=True)], schema=PIECES)
