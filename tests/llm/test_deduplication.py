"""Exact and near-duplicate groups against brute force, and the edge cases their docstrings define."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from depotline.llm import mixing, quality_rules
from depotline.llm.components import connected_components
from depotline.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from depotline.llm.near_dedup import drop_near_duplicates, near_duplicates
from depotline.llm.workspace import Workspace
from tests.llm.helpers import DOCUMENTS, LOWER, WORD, documents, odd_texts, prose


def edited(text: str, changes: int, seed: int) -> str:
    words, draw = text.split(), random.Random(seed)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(1000)}"
    return " ".join(words)


def near_texts() -> list:
    base = [prose(k, 120) for k in range(4)]
    copies = [edited(base[k % 4], k % 6, k) for k in range(60)]
    return odd_texts() + base + copies + [prose(100 + k, 30) for k in range(20)]


def shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k:k + size]) for k in range(len(words) - size + 1))


def brute_force_groups(texts: list, size: int, percent: int) -> dict[int, int]:
    sets = {k + 1: shingles(t, size) for k, t in enumerate(texts)}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark):
    texts = near_texts()
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts), shingle_words=4).collect()}
    expected = brute_force_groups(texts, 4, 80)
    assert {k: r.component_id for k, r in found.items()} == expected
    assert all(r.kept == (k == expected[k]) and r.n_shingles == len(shingles(texts[k - 1], 4)) for k, r in found.items())


def test_one_document_of_each_near_group_stays(spark):
    texts = near_texts()
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, g in brute_force_groups(texts, 5, 80).items() if k == g}


def test_exact_duplicates_equal_grouping_whole_texts(spark):
    long = prose(5, 3000)
    texts = [*odd_texts(), long + "a", long + "b", long + "A", long, *["same text"] * 30]
    groups = defaultdict(list)
    for k, t in enumerate(texts):
        groups[(t or "").translate(LOWER)].append(k + 1)
    expected = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    docs = documents(spark, texts)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in mark_exact_duplicates(docs).collect()}
    assert found == expected
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "twin text", "en", "s", 9), (None, "twin text", "en", "s", 9), (1, "twin text", None, None, None),
            (2, "twin text", "en", "s", 9), (2, "twin text", "en", "s", 9), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert sorted((r.doc_id or 0) for r in drop_exact_duplicates(docs).collect()) == [0, 0, 2, 3]
    near = [(r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect()]
    assert sorted(near) == [(0, 0, True), (0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False), (3, 3, True)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    assert near_duplicates(docs).count() == mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(10, 40)] + [(50, 51), (51, 50)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links, Workspace(spark, "test"), "chain").collect()}
    assert found == {k: 10 for k in range(10, 41)} | {50: 50, 51: 50}


def test_repeated_ids_lose_no_text(spark):
    long = prose(4, 40)
    texts = [(2, "a" + long), (5, "a" + long), (2, "b" + long), (7, "b" + long), (5, "b" + long), (None, "b" + long), (7, None), (7, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumns({n: F.lit("own") for n in ("_id", "id", "own", "_tokens", "_measured", "row")})
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("_id = 'own' and own = 'own'").count() == 4
    assert sorted((str(r.doc_id), str(r.text)[:1]) for r in kept.collect()) == [("5", "a"), ("7", "N"), ("7", "b"), ("None", "b")]
    marked = mark_exact_duplicates(docs)
    assert marked.count() == 8 and marked.where("kept").count() == 4 and marked.where("doc_id = 2").agg(F.sum("group_size")).first()[0] == 5


def test_own_columns_pass_through_every_filter(spark):
    docs = documents(spark, [prose(k) for k in range(3)]).withColumns({n: F.lit("own") for n in ("_id", "_tokens", "_measured", "_source", "row")})
    for keep in (lambda d: quality_rules.keep_accepted(d, "v1"), drop_exact_duplicates, drop_near_duplicates, mixing.sample_mix):
        docs = keep(docs)
        assert docs.where("_id = 'own' and _tokens = 'own' and _measured = 'own' and _source = 'own' and row = 'own'").count() == docs.count() > 0
