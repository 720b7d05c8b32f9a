"""Toxicity of texts: a learned lexicon, matched with misspellings and weighed by context.

The lexicon is a trie of word stems.  Intersecting it with Levenshtein
automata gives one table of states that accepts every word beginning within
one edit of a stem, so all words of a batch are matched together, one byte a
step.  Each match is then
weighed by what surrounds it: a term quoted or reported counts less than
one that is used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.llm.sampling import sample_per_label
from depotline.llm.words import LOWER, slices, text_bytes
from depotline.llm.workspace import Workspace

#: Labelled documents of each kind that the lexicon and the weights are learned from.
TRAINING_DOCUMENTS = 1500
SHORTEST_STEM, LONGEST_STEM = 4, 12
#: Terms shorter than this match only as they are spelled.
LEAST_TO_MISSPELL = 5
#: Limits to choose from for how surprising a term's counts must be if it had no meaning (natural log of the odds against).
EVIDENCE_LIMITS = (16.0, 14.0, 12.0, 10.0, 8.0, 7.0, 6.0, 5.0)
FOLDS = 4
MISSPELLED, QUOTED = 0.7, 0.25
#: Share of clean texts in which near spellings of a stem may occur; beyond it, the stem matches only as it is spelled.
ORDINARY = 0.002
CONTEXT_BYTES = 60
#: Words near a term that show it is reported, not used.
REPORTING = frozenset("said says called calls wrote writes word words term quote quoted insult insults".split())
QUOTES = ('"', "“", "”", "«", "»")

LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Characters that hide a letter inside a word.
MASKS = np.isin(np.arange(256), np.frombuffer(b"*@$!", np.uint8))


@dataclass
class Matcher:
    """State 0 is dead and 1 the start; ``accepts`` holds 1 + term index, with ``edits`` beside it.

    Terms are stems: a word may go on after them.
    """

    terms: list[str]
    step: np.ndarray
    accepts: np.ndarray
    edits: np.ndarray

    @classmethod
    def build(cls, terms: Iterable[str], strict: Collection[str] = ()) -> Matcher:
        """The trie of all terms intersected with their Levenshtein automata, as one deterministic table.

        ``strict`` terms, and short ones, match without edits only.
        """
        terms = list(terms)
        loose_terms = {t for t in terms if len(t) >= LEAST_TO_MISSPELL and t not in strict}
        children, ends, lenient = [{}], {}, [False]
        for index, term in enumerate(terms):
            node, loose = 0, term in loose_terms
            lenient[0] |= loose
            for byte in term.encode():
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    lenient.append(False)
                node = children[node][byte]
                lenient[node] |= loose
            ends[node] = index

        def closed(reached: dict[int, int]) -> tuple:
            """With the nodes that a missing letter leads to; each node at its fewest edits."""
            out = dict(reached)
            for node, edits in reached.items():
                for after in children[node].values() if edits == 0 else ():
                    if lenient[after]:
                        out[after] = min(out.get(after, 1), 1)
            return tuple(sorted(out.items()))

        def final(state: tuple) -> list[tuple[int, int]]:
            return [(e, ends[node]) for node, e in state if node in ends and (e == 0 or terms[ends[node]] in loose_terms)]

        def follow(state: tuple, byte: int | None) -> tuple:
            out: dict[int, int] = {}
            for node, edits in state:
                if node in ends and (edits == 0 or terms[ends[node]] in loose_terms):
                    out[node] = min(out.get(node, edits), edits)  # the word goes on after its stem
                after = children[node].get(byte)
                if after is not None:
                    out[after] = min(out.get(after, edits), edits)
                if edits == 0:
                    for other in (node, *children[node].values()):  # a letter too many, or another letter
                        if lenient[other]:
                            out[other] = min(out.get(other, 1), 1)
            return closed(out)

        start = closed({0: 0})
        known, queue, rows = {(): 0, start: 1}, [start], [np.zeros(256, np.int32)]
        for state in queue:
            def number(after: tuple) -> int:
                if after not in known:
                    known[after] = len(known)
                    queue.append(after)
                return known[after]

            row = np.full(256, number(follow(state, None)), np.int32)
            for byte in {b for node, _ in state for b in children[node]}:
                row[byte] = number(follow(state, byte))
            rows.append(row)
        accepts, edits = np.zeros(len(known), np.int32), np.zeros(len(known), np.int32)
        for state, k in known.items():
            if reached := final(state):
                edits[k], accepts[k] = min(reached)[0], min(reached)[1] + 1
        return cls(terms, np.stack(rows), accepts, edits)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words match, with 1 + the term's index and the number of edits."""
        alive, state = np.arange(len(starts)), np.ones(len(starts), np.int32)
        found, position = [], starts.copy()
        while len(alive):
            state = self.step[state, data[position]]
            position = position + 1
            ended = position == ends[alive]
            hit = ended & (self.accepts[state] > 0)
            found.append((alive[hit], self.accepts[state[hit]], self.edits[state[hit]]))
            going = ~ended & (state > 0)
            alive, state, position = alive[going], state[going], position[going]
        which, term, edits = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(3))
        order = np.argsort(which)
        return which[order], term[order], edits[order]


@dataclass
class ToxicityModel:
    """A lexicon, the uses of each term that mean nothing yet, and the logistic curve from abuse to chance."""

    matcher: Matcher
    free_uses: np.ndarray
    slope: float = 4.0
    bias: float = -3.0

    def chance(self, abuse: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.log1p(abuse) + self.bias)))

    def abuse(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Per text the weight of all its matches, and the terms they stand for."""
        data, bounds = text_bytes(pc.utf8_lower(texts))
        lower, letters = LOWER[data], LETTERS[data]
        inner = np.zeros(len(data) + 2, bool)
        inner[1:-1] = letters
        word = letters | (MASKS[data] & inner[:-2] & inner[2:])
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before, after = np.concatenate([[False], word[:-1]]), np.concatenate([word[1:], [False]])
        starts = np.flatnonzero(word & (~before | edge[:-1]))
        ends = np.flatnonzero(word & (~after | edge[1:])) + 1
        which, term, edits = self.matcher.match(lower, starts, ends)
        uses: dict[tuple[int, int], float] = {}
        terms: list[list[str]] = [[] for _ in range(len(texts))]
        for k, t, e in zip(which.tolist(), (term - 1).tolist(), edits.tolist(), strict=True):
            low, high = starts[k], ends[k]
            text = int(np.searchsorted(bounds, low, "right")) - 1
            left = data[max(bounds[text], low - CONTEXT_BYTES):low].tobytes().decode(errors="ignore")
            right = data[high:min(bounds[text + 1], high + CONTEXT_BYTES)].tobytes().decode(errors="ignore")
            weight = (MISSPELLED if e else 1.0) * (QUOTED if reported(left, right) else 1.0)
            uses[text, t] = uses.get((text, t), 0.0) + weight
            terms[text].append(("~" if e else "") + self.matcher.terms[t])
        weights = np.zeros(len(texts))
        for (text, t), used in uses.items():
            weights[text] += max(0.0, used - self.free_uses[t])
        return weights, terms


def reported(left: str, right: str) -> bool:
    """Whether a term between two stretches of text is quoted as a word, or in a report of what was said."""
    quoted = left.endswith(QUOTES) and right.startswith(QUOTES)
    inside = any(q in left for q in QUOTES) and any(q in right for q in QUOTES)
    return quoted or (inside and not REPORTING.isdisjoint((left + " " + right).lower().replace(",", " ").replace(":", " ").split()))


def _evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Natural log of the odds against these counts if the term had no meaning."""
    share = n_toxic / (n_toxic + n_clean)
    part = [F.when(n > 0, n * F.log(n / (toxic + clean) / expected)).otherwise(0.0) for n, expected in ((toxic, share), (clean, 1 - share))]
    return part[0] + part[1]


def learn_lexicon(sample: DataFrame, least_evidence: float) -> dict[str, tuple[int, float]]:
    """Word stems that mark toxic texts, with how many uses of each mean nothing and the evidence for it.

    A stem occurs in at least 1% of toxic texts, more often than chance
    explains, and beside many different words: the words of one text that was
    copied often always have the same neighbour.  A stem that marks texts
    better when it occurs twice has one free use.  Of stems that begin alike,
    only the most telling one is taken.
    """
    total = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = total.get(1, 0), total.get(0, 0)
    if not n_toxic or not n_clean:
        return {}
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.transform("words", lambda w, k: F.struct(w.alias("word"), F.get("words", k + 1).alias("next")))
    seen = (sample.select("id", "toxic", words.alias("words")).select("id", "toxic", F.inline(pairs))
            .where(F.length("word") >= SHORTEST_STEM).groupBy("id", "toxic", "word").agg(F.count(F.lit(1)).alias("n"), F.min("next").alias("next")))
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM)))
    stems = (seen.select("id", "toxic", "n", "next", F.explode(F.transform(lengths, lambda k: F.substring(F.col("word"), F.lit(1), k))).alias("stem"))
             .groupBy("id", "toxic", "stem").agg(F.sum("n").alias("n"), F.min("next").alias("next")))

    def texts(toxic: int, uses: int) -> Column:
        return F.count_if((F.col("toxic") == toxic) & (F.col("n") >= uses))

    counts = stems.groupBy("stem").agg(
        *[texts(t, u).alias(f"{name}_{u}") for t, name in ((1, "toxic"), (0, "clean")) for u in (1, 2)],
        F.approx_count_distinct(F.when(F.col("toxic") == 1, F.col("next"))).alias("neighbours"))
    once, twice = [F.when(F.col(f"toxic_{u}") * n_clean > F.col(f"clean_{u}") * n_toxic * 5,
                          _evidence(F.col(f"toxic_{u}"), F.col(f"clean_{u}"), n_toxic, n_clean)).otherwise(0.0) for u in (1, 2)]
    marked = (counts.select("stem", "toxic_1", "neighbours", once.alias("once"), twice.alias("twice"))
              .where((F.col("toxic_1") >= 0.01 * n_toxic) & (F.col("neighbours") >= F.col("toxic_1") * 0.4)
                     & (F.greatest("once", "twice") >= least_evidence)))
    taken: dict[str, tuple[int, float]] = {}
    beginnings: set[str] = set()
    for r in marked.orderBy(F.desc(F.greatest("once", "twice")), F.desc(F.length("stem")), "stem").collect():
        parts = [r.stem[:k] for k in range(SHORTEST_STEM, len(r.stem) + 1)]
        if r.stem not in beginnings and taken.keys().isdisjoint(parts):
            taken[r.stem] = int(r.twice > r.once), max(r.once, r.twice)
            beginnings.update(parts)
    return taken


def choose_evidence(sample: DataFrame) -> float:
    """The evidence limit whose lexicon tells toxic texts best (by F1) when they are held out; of equals, the strictest.

    A fixed limit fits one size of sample only: with few labelled texts, the
    terms of a rare language cannot reach a limit that suits many.  The
    evidence for a real term grows with the sample, so the limit found on a
    part of it is raised in proportion, up to the strictest.
    """
    fold = F.pmod(F.xxhash64("id", "text"), F.lit(FOLDS))
    judged = []
    for k in range(FOLDS):
        stems = learn_lexicon(sample.where(fold != k), min(EVIDENCE_LIMITS))
        model = ToxicityModel(Matcher.build(stems, stems), np.zeros(len(stems)))
        for toxic, terms in sample.where(fold == k).select("toxic", _scored(model)(F.col("text")).getField("terms")).collect():
            judged.append((toxic, max((stems[t][1] for t, n in Counter(terms).items() if n > stems[t][0]), default=0.0)))

    def f1(limit: float) -> float:
        found = [toxic for toxic, evidence in judged if evidence >= limit]
        return 2 * sum(found) / max(1, len(found) + sum(toxic for toxic, _ in judged))

    return min(max(EVIDENCE_LIMITS, key=f1) * FOLDS / (FOLDS - 1), max(EVIDENCE_LIMITS))


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model fitted to a bounded sample of texts labelled 1 or 0; without any, it finds nothing."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label).alias("toxic"))
    sample = Workspace(labelled.sparkSession, "toxicity").save(
        sample_per_label(rows, "toxic", F.coalesce(F.col("id").cast("string"), F.col("text")), TRAINING_DOCUMENTS), "sample")
    lexicon = learn_lexicon(sample, choose_evidence(sample))
    terms, free_uses = list(lexicon), [free for free, _ in lexicon.values()]
    loose = ToxicityModel(Matcher.build(terms), np.array(free_uses))
    near = (sample.where("toxic = 0").select(F.explode(F.array_distinct(_scored(loose)(F.col("text")).getField("terms"))).alias("term"))
            .where("term like '~%'").groupBy("term").count())
    n_clean = sample.where("toxic = 0").count()
    strict = {r.term[1:] for r in near.where(F.col("count") > ORDINARY * n_clean).collect()}
    model = ToxicityModel(Matcher.build(terms, strict), np.array(free_uses))
    judged = sample.select("toxic", _scored(model)(F.col("text")).getField("abuse").alias("abuse")).toPandas()
    if judged["toxic"].nunique() == 2:
        _fit_curve(model, judged["abuse"].to_numpy(), judged["toxic"].to_numpy(float))
    return model


def _fit_curve(model: ToxicityModel, abuse: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression with a little shrinkage, by Newton's method."""
    x = np.stack([np.log1p(abuse), np.ones(len(abuse))], axis=1)
    weights = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - 1e-2 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    model.slope, model.bias = float(max(weights[0], 0.0)), float(weights[1])


def _scored(model: ToxicityModel):
    @F.arrow_udf(T.StructType([T.StructField("abuse", T.DoubleType()), T.StructField("score", T.DoubleType()),
                               T.StructField("terms", T.ArrayType(T.StringType()))]))
    def scored(texts: pa.Array) -> pa.Array:
        weights, terms = [np.zeros(0)], []
        for part in slices(texts):
            found = model.abuse(part)
            weights.append(found[0])
            terms += found[1]
        abuse = np.concatenate(weights)
        return pa.StructArray.from_arrays([pa.array(abuse), pa.array(model.chance(abuse)), pa.array(terms, pa.list_(pa.string()))],
                                          ["abuse", "score", "terms"])

    return scored


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and the lexicon ``terms`` found.

    Misspelled terms are marked ``~``.  Only the text counts.  Null and empty texts get the score of a text without any term.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), _scored(model)(F.col(text_col)).alias("_s"))
    return rows.select("doc_id", F.col("_s.score").alias("score"), (F.col("_s.score") >= 0.5).cast("int").alias("predicted"),
                       F.col("_s.terms").alias("terms"))
