"""Packing documents into training sequences of fixed length, with a bounded number of open windows.

Every partition keeps a fixed number of windows open.  A piece goes to the
window that it fills best; if it fits none, the fullest window is closed.
What is still open at a partition's end is packed once more, with the
leftovers of many partitions together.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotline.llm.workspace import Workspace

SEQUENCE_TOKENS = 2048
OPEN_WINDOWS = 64
END_OF_TEXT = 1
#: Partitions whose open windows are packed together at the end.
MERGED_PARTITIONS = 64
BATCH_PIECES = 2000
PIECES = ("doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long, open boolean")
SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])

#: Pattern by which byte-level vocabularies of this kind split text into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


def encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """A function from text to token ids, as the ``tokenizers`` file given as JSON text defines them.

    Byte-level BPE files whose ids follow their merge order run in tiktoken,
    which gives the same ids in a quarter of the time; others run as they are.
    Special tokens are not added, and their names within a text are plain text.
    """
    spec = json.loads(tokenizer_json)
    model, vocabulary = spec["model"], spec["model"].get("vocab", {})
    merges = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
    order = [vocabulary["".join(m)] for m in merges] if model.get("type") == "BPE" else []
    split = spec.get("pre_tokenizer") or {}
    plain = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
             and not spec.get("normalizer") and order == sorted(order))
    if plain:
        import tiktoken

        special = {t["content"] for t in spec.get("added_tokens", [])}
        of_character = _byte_characters()
        ranks = {bytes(of_character[c] for c in token): k for token, k in vocabulary.items() if token not in special}
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda text: encoding.encode_to_numpy(text, disallowed_special=())
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


class Windows:
    """The open windows of one partition; closed ones collect in ``done``."""

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, window), sorted
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, piece: tuple) -> None:
        """Place a piece (doc_id, start, length, ids, doc_tokens) of at most one window's length."""
        at = bisect_left(self.room, (piece[2], -1))
        if at < len(self.room):
            free, window = self.room.pop(at)
        else:
            if len(self.room) == self.most:
                self.close(self.room.pop(0)[1], still_open=False)
            free, window = self.size, self.next_id
            self.next_id += 1
            self.pieces[window] = []
        self.pieces[window].append((*piece, window, self.size - free))
        if free > piece[2]:
            insort(self.room, (free - piece[2], window))
        else:
            self.close(window, still_open=False)

    def close(self, window: int, still_open: bool) -> None:
        self.done += [(*piece, still_open) for piece in self.pieces.pop(window)]

    def finish(self, still_open: bool) -> None:
        while self.room:
            self.close(self.room.pop()[1], still_open)

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        while len(self.done) > least:
            part, self.done = self.done[:BATCH_PIECES], self.done[BATCH_PIECES:]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), SCHEMA, strict=True)],
                                             schema=SCHEMA)


def _first_id(merged: int) -> int:
    """Sequence ids of a task: its partition in the upper half; those of merged leftovers are negative."""
    start = TaskContext.get().partitionId() << 32
    return start - (1 << 62) if merged else start


def pack(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS, end_id: int = END_OF_TEXT) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``size`` tokens.

    A document is its tokens and ``end_id``; null and empty texts are that id
    alone.  It is cut only where it fills a whole sequence, so what remains
    lies in one piece.  Returns per piece: ``doc_id``, ``start`` (tokens of
    the document before it), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in its
    sequence, without gaps.  Ids of documents may be null or repeat; every
    row is packed.
    """
    work = Workspace(docs.sparkSession, "packing")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = encoder(tokenizer_json), Windows(size, open_windows, _first_id(merged=False))
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    windows.add((doc_id.as_py(), start, len(piece), piece.tobytes(), len(ids)))
                yield from windows.batches(BATCH_PIECES)
        windows.finish(still_open=True)
        yield from windows.batches(0)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, open_windows, _first_id(merged=True))
        for batch in batches:
            for piece in zip(*[c.to_pylist() for c in batch.columns[:5]], strict=True):
                windows.add(piece)
            yield from windows.batches(BATCH_PIECES)
        windows.finish(still_open=False)
        yield from windows.batches(0)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    packed = work.save(rows.mapInArrow(tokenise, PIECES), "packed")
    left = packed.where("open")
    together = F.floor(F.shiftright("sequence_id", 32) / MERGED_PARTITIONS)
    merged = left.repartition(together).mapInArrow(merge, PIECES)
    return packed.where("not open").unionAll(merged).drop("open")
