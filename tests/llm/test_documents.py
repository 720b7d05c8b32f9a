"""Quality rules, line deduplication, mixing, licences, language, toxicity, packing and chat formatting on small tables."""

from __future__ import annotations

import json
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from depotline.llm import chat_format, language_id, line_dedup, mixing, packing, quality_rules, toxicity
from depotline.llm.license_scan import scan_licenses
from tests.llm.helpers import DOCUMENTS, WORD, documents, odd_texts, prose


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def measured(text: str | None) -> list[int]:
    text = text or ""
    words, lines, seen, repeated = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set(), 0
    for line in lines:
        repeated += line in seen
        seen.add(line)
    runs = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    twice = {run for run, n in Counter(runs).items() if n > 1}
    covered = {k + j for k, run in enumerate(runs) if run in twice for j in range(8)}
    return [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)]


def test_quality_measures_equal_plain_python(spark, empty):
    texts = [*odd_texts(), "a b c d e f g h " * 4, "x\ny\nx\n x\n", "# | $ <b>", prose(3) + "\n" + prose(3)]
    ledger = quality_rules.rule_ledger(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[r[m] for m in quality_rules.MEASURES[:5]] for r in ledger] == [measured(t) for t in texts]
    assert quality_rules.rule_ledger(empty).count() == 0


def test_policies_read_the_ledger(spark):
    docs = documents(spark, [prose(1), prose(2).upper(), "too short", None, "a | b " * 40])
    assert [r.doc_id for r in quality_rules.keep_accepted(docs, "v1").collect()] == [1]
    assert quality_rules.keep_accepted(docs, "v1").columns == docs.columns
    report = {r.rule: (r.failing, r.only_this_rule) for r in quality_rules.ablation(quality_rules.rule_ledger(docs), "v1").collect()}
    assert report["mostly_upper_case"] == (1, 1) and report["too_few_words"] == (2, 2) and report["repeated_passages"][0] == 1


def test_recurring_templates_are_dropped_but_for_their_first_document(spark, empty):
    notice = "Report number {} was made for the {} office of this company in good order"
    texts = [f"{prose(k)}\n{notice.format(k, 'north' if k % 2 else 'south')}\n\n{prose(k + 500)}" for k in range(12)]
    found = {r.doc_id: r for r in line_dedup.drop_recurring_lines(documents(spark, [*texts, *odd_texts()])).collect()}
    assert found[1].text == texts[0]
    assert all(found[k + 1].text == f"{prose(k)}\n\n{prose(k + 500)}" and found[k + 1].n_dropped == 1 for k in range(1, 12))
    assert [found[13 + k].text for k in range(len(odd_texts()))] == odd_texts()
    assert line_dedup.drop_recurring_lines(empty).count() == 0


def test_mixing_meets_given_shares(spark, empty):
    draw = random.Random(1)
    rows = [(k, prose(k, 20), draw.choice(["en"] * 8 + ["fr"] * 2), draw.choice(["big"] * 9 + ["small"]), 0) for k in range(3000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    mixed = mixing.calibrated(docs, {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.7, "fr": 0.3}}, smoothing=1.0)
    weight = F.col("_tokens") * F.col("_probability")
    for column, value, share in (("_source", "small", 0.5), ("_lang", "fr", 0.3)):
        got = mixed.agg(F.sum(F.when(F.col(column) == value, weight)) / F.sum(weight)).first()[0]
        assert abs(got - share) < 0.12
    assert mixing.sample_mix(docs).columns == docs.columns and mixing.sample_mix(empty).count() == 0
    assert mixing.calibrated(documents(spark, odd_texts())).where("_probability between 0 and 1").count() == len(odd_texts())


def test_raking_meets_both_marginals(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 50), ("b", "y", 10)], "s string, l string, tokens long")
    raked = mixing.rake(cells, ["s", "l"], {"s": {"a": 1.0, "b": 1.0}, "l": {"x": 1.0, "y": 1.0}}, sweeps=20).collect()
    total = defaultdict(float)
    for r in raked:
        total[r.s] += r.weight
        total[r.l] += r.weight
    assert np.allclose([total[k] for k in "abxy"], 1.0, atol=1e-3)


def test_licences(spark, empty):
    texts = ["Some text.\nLicensed under the Apache License, Version 2.0.\nMore text.", "released under the mit licence terms MIT License",
             "ALL RIGHTS RESERVED", *odd_texts()]
    found = [r.licenses for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found[0] == ["Apache-2.0"] and found[2] == ["all-rights-reserved"] and not any(found[3:])
    assert scan_licenses(empty).count() == 0


def test_licences_wrapped_embedded_and_prefixed(spark):
    # Made up for the test around standard notices.
    cases = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
        "files (the \"Software\"), to deal\nin the Software without restriction, including": [(1, "MIT-permission")],
        prose(5) + "\n// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.\n": [(2, "BSD-3-Clause")],
        "Copyright 2024 Example Ltd. All rights reserved.": [(1, "all-rights-reserved")],
        prose(6, 900) + "\n\nThe photos on this page are licensed under CC BY 4.0 unless noted otherwise. " + prose(7, 900)
        + "\nAll rights\nreserved. Released under the MIT License.": [(3, "CC-BY-4.0"), (4, "all-rights-reserved"), (5, "MIT")],
        "All rights are reserved by law, and a license can be found in the usual place.": [],
    }
    found = scan_licenses(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [[(m.line, m.license) for m in r.matches] for r in found] == list(cases.values())


def test_language_of_held_out_texts(spark, empty):
    folder = os.environ["TEST_DATA_DIR"]
    docs = spark.read.parquet(f"{folder}/sf0.01/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    network = language_id.train(docs.where(~held_out))
    right = language_id.identify(docs.where(held_out), network).join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    odd = language_id.identify(documents(spark, [None, "", "12 34 !?"]), network).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3
    assert language_id.train(empty) is None and language_id.identify(documents(spark, ["abc"]), None).first().lang_pred == "und"


def edit_distance_at_most_one(stem: str, word: str) -> bool:
    """Whether some beginning of ``word`` is within one edit of ``stem``."""
    def near(a: str, b: str) -> bool:
        if abs(len(a) - len(b)) > 1:
            return False
        k = next((k for k in range(min(len(a), len(b))) if a[k] != b[k]), min(len(a), len(b)))
        return a[k + 1:] == b[k + 1:] or a[k:] == b[k + 1:] or a[k + 1:] == b[k:]

    return any(near(stem, word[:n]) for n in range(len(word) + 1))


def test_matcher_equals_edit_distance():
    import pyarrow as pa

    from depotline.llm.words import Words

    draw, stems = random.Random(2), ["badword", "nasty"]
    words = ["".join(draw.choices("badworny", k=draw.randint(1, 9))) for _ in range(500)]
    for stem in stems * 100:
        at = draw.randrange(len(stem))
        words.append(stem[:at] + draw.choice(["", "x", stem[at] + "x", "xx"]) + stem[at + 1:] + draw.choice(["", "s", "ness"]))
    split = Words(pa.array([" ".join(words)]))
    found = toxicity.Matcher.build(stems).match(split.data, split.starts, split.ends)[0].tolist()
    assert found == [k for k, w in enumerate(words) if any(edit_distance_at_most_one(s, w) for s in stems)]


def test_toxicity_of_misspelled_and_quoted_terms(spark, empty):
    # Made-up insult and texts.
    labelled = documents(spark, [prose(k, 15) + (" you grumblor " if k % 2 else " ") + prose(k + 900, 15) for k in range(200)])
    model = toxicity.train(labelled.withColumn("toxic", (F.col("doc_id") % 2 == 0).cast("int")))
    assert "grumblor" in {t.ljust(8, "?") for t in model.matcher.terms} or any("grumblor".startswith(t) for t in model.matcher.terms)
    texts = [prose(1), f"{prose(2)} you grumblor", f"{prose(3)} you grumb1or", f'{prose(4)} the word "grumblor" is rude', None, ""]
    score = [r.score for r in toxicity.score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()]
    assert score[1] > 0.5 and score[2] > 0.5 and score[0] == score[4] == score[5] < 0.5 and score[3] < score[2]
    assert not toxicity.train(empty.withColumn("toxic", F.lit(1))).matcher.terms


def test_terms_match_in_any_case(spark):
    # Made-up insult with letters outside ASCII.
    labelled = documents(spark, [prose(k, 15) + (" übelork " if k % 2 else " ") + prose(k + 900, 15) for k in range(200)])
    model = toxicity.train(labelled.withColumn("toxic", (F.col("doc_id") % 2 == 0).cast("int")))
    scored = toxicity.score_toxicity(documents(spark, [f"{prose(2000)} ÜBELORK {prose(2001)}", prose(2002)]), model)
    assert [r.predicted for r in scored.orderBy("doc_id").collect()] == [1, 0]


def test_mixing_takes_scarce_values_whole_and_meets_the_rest(spark):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 300), ("b", "x", 500), ("b", "y", 200), ("c", "x", 90), ("c", "y", 5)], "s string, l string, tokens long")
    wanted = {"s": {"a": 0.4, "b": 0.4, "c": 0.2}, "l": {"x": 0.5, "y": 0.5}}
    first = mixing.rake(cells, ["s", "l"], wanted).select("s", "l", "tokens", (F.col("weight") * 450).alias("start"))
    raked = mixing.rake(first, ["s", "l"], wanted, size=450.0, sweeps=12).collect()
    total = defaultdict(float)
    for r in raked:
        assert r.weight <= r.tokens + 1e-9
        total[r.s] += r.weight
        total[r.l] += r.weight
    assert np.allclose([total[k] for k in "abxy"], [180, 180, 225, 225], rtol=0.02) and total["c"] <= 95


def test_toxic_terms_of_few_texts_are_learned(spark):
    # Made-up insults and texts: one insult is common, the other stands in 7 of 240 texts.
    insults = ["grumblor"] * 40 + ["zwackelig"] * 7 + [""] * 193
    labelled = documents(spark, [f"{prose(k, 15)} {insult} {prose(k + 900, 15)}" for k, insult in enumerate(insults)])
    model = toxicity.train(labelled.withColumn("toxic", (F.col("doc_id") <= 47).cast("int")))
    scored = toxicity.score_toxicity(documents(spark, [f"{prose(2000)} zwackelig {prose(2001)}", prose(2002)]), model)
    assert [r.predicted for r in scored.orderBy("doc_id").collect()] == [1, 0]


def test_every_telling_stem_is_kept(spark):
    # Made-up insults: 130 words that begin differently, 60 of them in each toxic text.
    draw = random.Random(3)
    insults = [f"{a}{b}{a}{b}ax" for a in "bcdfghjklmnpq" for b in "rstvwxyzei"]
    texts = [" ".join(draw.sample(insults, 60)) if k % 2 else prose(k) for k in range(200)]
    model = toxicity.train(documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 2 == 0).cast("int")))
    assert all(any(word.startswith(t) for t in model.matcher.terms) for word in insults)


def test_packing_is_an_exact_round_trip(spark, empty):
    from tokenizers import Tokenizer

    vocabulary = (Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text()
    texts = [*odd_texts(), *[prose(k, 10 + 13 * k) for k in range(80)], "<|endoftext|> it's  1234\n\n  x"]
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(documents(spark, texts).repartition(3), vocabulary, open_windows=8).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        own = sorted(pieces[k + 1], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] and own[0].doc_tokens == len(ids)
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist() and sum(r.length for r in own) <= 2048
    assert packing.pack(empty, vocabulary).count() == 0


def test_other_tokenizer_files_run_as_they_are():
    vocabulary = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    from tokenizers import Tokenizer

    assert json.loads(vocabulary)
    assert packing.encoder(vocabulary)("Some words here").tolist() == Tokenizer.from_str(vocabulary).encode("Some words here", add_special_tokens=False).ids


def test_conversations_are_read_back_exactly(spark):
    # Made-up turns that imitate the template's control strings.
    rows = [(1, None, None, None), (1, 0, "a\\n\nb<turn>", "<turn>\\<next></turn>\n<\\\\/turn>\n"), (1, 1, "assistant", "x<"),
            (1, 1, "assistant", "x<"), (1, 2, "assistant", "/turn>"), (1, 3, "user", ""), (2, 5, "assistant", "ünï")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(0))
    done = chat_format.format_conversations(turns).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).orderBy("conv_id").collect()
    assert [tuple(t) for t in done[0].turns] == [(r[2] or "", r[3] or "") for r in rows if r[0] == 1]
    assert [r.learned for r in done] == ["x<x</turn>", "ünï"]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
