"""Tight packing: exact round trip of token ids, and sequence counts against proven bounds."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from depotline.llm import tight_packing as tp
from depotline.llm.word_ids import WordEncoder
from depotline.llm.workspace import Workspace
from tests.llm.helpers import documents, odd_texts, prose


def vocabulary() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


def plain_ids(texts) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary())
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_word_ids_equal_the_tokenizer(monkeypatch):
    texts = [*odd_texts(), "Σας ΣΑΣ it's İSTANBUL don't x y é a\u0085b", "<|endoftext|> a<|startoftext|>b", "日本語 12345 ½", "'TIS we'Ll 's 'sx",
             "a\x1cb\x00c\x7f x\x0by", prose(9, 500)]
    encoder = WordEncoder(vocabulary())
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))] == plain_ids(texts)
    monkeypatch.setattr("depotline.llm.word_ids.REMEMBERED", 10)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))] == plain_ids(texts)


def test_packing_is_an_exact_round_trip(spark):
    texts = [*odd_texts(), *[prose(k, 5 + 11 * k) for k in range(90)]]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in tp.pack_tightly(documents(spark, texts).repartition(3), vocabulary(), most=20).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for k, ids in enumerate(plain_ids(texts)):
        own = sorted(pieces[k + 1], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist() == [*ids, 0]
        assert [r.start for r in own] == [2048 * n for n in range(len(own))] and all(r.length == 2048 for r in own[:-1])
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist() and sum(r.length for r in own) <= 2048
    assert tp.pack_tightly(documents(spark, texts).limit(0), vocabulary()).count() == 0


def fewest(lengths: tuple, size: int) -> int:
    """The least number of sequences, by trying every way to fill them."""
    @cache
    def need(left: tuple) -> int:
        if not left:
            return 0
        best = len(left)
        for chosen in range(1 << (len(left) - 1)):
            rest = tuple(x for k, x in enumerate(left[1:]) if not chosen >> k & 1)
            if left[0] + sum(left[1:]) - sum(rest) <= size:
                best = min(best, 1 + need(rest))
        return best

    return need(tuple(sorted(lengths)))


def test_bounds_never_exceed_the_optimum():
    draw = random.Random(7)
    tight = 0
    for _ in range(150):
        size = draw.randint(6, 20)
        lengths = sorted((draw.randint(1, size) for _ in range(draw.randint(1, 7))), reverse=True)
        bound, optimum = tp.least_sequences(np.array(lengths), size), fewest(tuple(lengths), size)
        packed = len(tp.best_fit_decreasing(np.array(lengths), size)[2])
        assert bound <= optimum <= packed
        tight += bound == optimum
    assert tight > 140


def test_exchanges_close_gaps(spark):
    draw = random.Random(8)
    lengths = [draw.randint(1, 60) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "key long, length long")
    placed = tp.pack_lengths(pieces, Workspace(spark, "test"), 100, most=100)
    assert placed.count() == 3000
    used = placed.join(pieces, "key").groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert used.agg(F.max("n")).first()[0] <= 100
    assert used.count() <= tp.least_sequences(np.array(lengths), 100) + 2
