"""Collocations against plain Python counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from depotline.llm import phrases
from depotline.llm.workspace import Workspace
from tests.llm.helpers import DOCUMENTS, LOWER, odd_texts

LEAST = 3


def counted(rows) -> tuple[dict, Counter]:
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    found[lang or "und"][tuple(words[k:k + size])] += 1
    return found, total


def expected(rows, most: int) -> set:
    found, total = counted(rows)
    out = set()
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if a >= LEAST and len(p) > 1}
        ranked = []
        for phrase, a in frequent.items():
            text = " ".join(phrase)
            if any(len(q) > len(phrase) and 100 * b >= 80 * a and any(q[k:k + len(phrase)] == phrase for k in range(len(q)))
                   for q, b in frequent.items()):
                continue
            score, cut = min((2000000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, text.encode(), count[phrase[:cut]], count[phrase[cut:]]))
        out |= {(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:most])}
    return out


def made_up_rows() -> list[tuple]:
    """Texts of few words, so that phrases repeat, with odd separators and a fixed passage."""
    draw = random.Random(4)
    texts = ["".join(draw.choice(["a", "b", "the", "Of", "é", "x-y"]) + draw.choice([" ", " ", " ", "\t ", ", ", ".", "\n", " "])
                     for _ in range(40)) for _ in range(60)]
    texts += [f"{'the ' * draw.randint(0, 9)}one fixed passage of seven words here! {k}" for k in range(5)]
    return [(draw.choice(["en", "en", "fr", None]), t) for t in texts] + [("en", t) for t in odd_texts()]


def test_collocations_equal_plain_counts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, lang, None, 0) for k, (lang, t) in enumerate(rows)], DOCUMENTS)
    for most in (2000, 5):
        got = [tuple(r)[:8] for r in phrases.collocations(docs.repartition(3), least=LEAST, most=most).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_every_shorter_count_follows_from_the_edges(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, lang, None, 0) for k, (lang, t) in enumerate(rows)], DOCUMENTS)
    edges = phrases.phrase_graph(docs, Workspace(spark, "test"), least=LEAST).collect()
    found, total = counted(rows)
    assert {r.lang: r.n for r in edges if not r.phrase} == total
    for lang, count in found.items():
        flow = Counter()
        for r in edges:
            if r.lang == lang and r.phrase:
                for k in range(1, 5):
                    flow[tuple(r.phrase.split(" ")[:k])] += r.n if k <= len(r.phrase.split(" ")) else 0
        assert all(flow[p] == a for p, a in count.items() if a >= LEAST)


def test_a_fixed_passage_is_compacted(spark):
    # Made-up notice in documents that share nothing else.
    docs = spark.createDataFrame([(k, f"w{k} this notice never changes at all w{k}", "en", None, 0) for k in range(4)], DOCUMENTS)
    found = {r.phrase: r.passage_words for r in phrases.collocations(docs, least=LEAST).collect()}
    assert found == {"this notice never changes": 6, "notice never changes at": 6, "never changes at all": 6}
