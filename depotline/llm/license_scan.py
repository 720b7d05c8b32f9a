"""Licence notices in texts, found by the Dice coefficient of word pairs against licence templates.

A notice may stand anywhere: on a line of its own, wrapped over several, or
inside a sentence.  Every stretch of words is therefore a candidate.  One that
reaches the limit shares so many pairs with its template that it must hold one
of a few chosen pairs, so only the surroundings of those are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Standard notices by SPDX identifier, or a plain name where there is none.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "all-rights-reserved": "All rights reserved.",
}
DICE = 0.7
GAP = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; everything between them is a gap."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), GAP, " "), " "), lambda w: w != "")


def _pairs(words: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                                        lambda word, k: F.concat(F.element_at(words, k + 1), F.lit(" "), word)))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), lambda v: then(v)), 1)


def _placed_pairs(text: Column) -> Column:
    """All pairs of neighbouring words in order, also across line ends: place, line of the first word (from 1) and pair."""
    lines = F.transform(F.split(text, "\n"), lambda line, k: F.transform(
        _words(line), lambda word: F.struct((k + 1).alias("line"), word.alias("word"))))
    return _let(F.flatten(lines), lambda words: F.transform(
        F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
        lambda word, k: _let(F.element_at(words, k + 1), lambda first: F.struct(
            k.alias("at"), first["line"].alias("line"), F.concat(first["word"], F.lit(" "), word["word"]).alias("pair")))))


def _areas(pairs: Column, telling: Column, widest: int) -> Column:
    """The surroundings of telling pairs; no stretch of up to ``widest`` pairs that holds one touches two areas."""
    def around(places: Column) -> Column:
        opens = F.filter(places, lambda at, k: (k == 0) | (at - F.get(places, k - 1) > 2 * widest))
        closes = F.filter(places, lambda at, k: (k == F.size(places) - 1) | (F.get(places, k + 1) - at > 2 * widest))
        return F.zip_with(opens, closes, lambda low, high: _let(
            F.greatest(low - widest, F.lit(0)), lambda start: F.slice(pairs, start + 1, high + widest - start + 1)))

    return _let(F.filter(pairs, lambda p: F.array_contains(telling, p["pair"]))["at"], around)


def _stretches(area: Column, template: Column, dice: float) -> Column:
    """Stretches of an area that reach ``dice`` for a template; each begins and ends with one of its pairs."""
    def scored(first: Column, last: Column) -> Column:
        inside = F.slice(area["pair"], first["at"] - F.get(area, F.lit(0))["at"] + 1, last["at"] - first["at"] + 1)
        score = _let(inside, lambda w: 2.0 * F.size(F.array_intersect(w, template["pairs"])) / (F.size(F.array_distinct(w)) + template["n"]))
        return F.struct(score.alias("score"), template["license"].alias("license"), (-first["at"]).alias("before"),
                        last["at"].alias("last"), first["line"].alias("line"))

    def from_each(own: Column) -> Column:
        return F.flatten(F.transform(own, lambda first, k: F.transform(
            F.filter(F.slice(own, k + template["least"], template["most"]), lambda last: last["at"] - first["at"] < template["most"]),
            lambda last: scored(first, last))))

    own = F.filter(area, lambda p: F.array_contains(template["pairs"], p["pair"]))
    return F.filter(_let(own, from_each), lambda s: s["score"] >= dice)


def _best_apart(stretches: Column) -> Column:
    """The best stretch, then the best of those that do not overlap it, and so on."""
    return F.aggregate(F.sort_array(stretches, asc=False), F.slice(stretches, 1, 0), lambda taken, s: F.when(
        F.exists(taken, lambda t: (-t["before"] <= s["last"]) & (-s["before"] <= t["last"])), taken).otherwise(F.concat(taken, F.array(s))))


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, dice: float = DICE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of each document.

    A notice is a stretch of words, anywhere in the text and across line ends,
    whose Dice coefficient ``2 * common / (pairs + template pairs)`` with a
    template is at least ``dice``.  Of stretches that overlap, the best one
    counts, ties going to the later name.  Returns one row per row of
    ``docs``: ``doc_id``, ``licenses`` (distinct names, sorted) and
    ``matches`` in order, with the ``line`` where the notice begins (from 1),
    ``license`` and ``score``.  Null and empty texts have none.

    Everything happens within a row, so nothing is shuffled and the templates
    are constants of the plan.
    """
    shapes = docs.sparkSession.range(1).select(*[F.struct(_pairs(_words(F.lit(text))), F.size(_words(F.lit(text))))
                                                 for text in templates.values()]).first()
    known, telling = [], set()
    for name, (pairs, words) in zip(templates, shapes, strict=True):
        if pairs:
            # A stretch of nothing but common pairs needs the fewest; one that holds all pairs may have the most others.
            least = max(1, math.ceil(len(pairs) * dice / (2 - dice) - 1e-9))
            most = int((words - 1) * (2 - dice) / dice + 1e-9)
            known.append((name, pairs, len(pairs), least, most))
            # Long words are rare, so their pairs lead to few places.
            telling.update(sorted(pairs, key=len, reverse=True)[:len(pairs) - least + 1])
    text = F.coalesce(F.col(text_col), F.lit(""))
    match_type = "array<struct<line:int,license:string,score:double>>"
    if not known:
        return docs.select(F.col(id_col).alias("doc_id"), F.array().cast("array<string>").alias("licenses"), F.array().cast(match_type).alias("matches"))
    constants = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(pairs).alias("pairs"), F.lit(n).alias("n"),
                                   F.lit(least).alias("least"), F.lit(most).alias("most")) for name, pairs, n, least, most in known])
    # Most texts hold no telling pair and are passed over without being split.
    mentions = F.lower(text).rlike(r"(?<![\p{L}\p{N}])(?:" + "|".join(p.replace(" ", GAP) for p in sorted(telling)) + r")(?![\p{L}\p{N}])")

    def notices(area: Column) -> Column:
        fitting = F.filter(constants, lambda t: F.size(F.array_intersect(area["pair"], t["pairs"])) >= t["least"])
        return _let(F.flatten(F.transform(fitting, lambda t: _stretches(area, t, dice))), _best_apart)

    areas = _let(_placed_pairs(text), lambda pairs: _areas(pairs, F.lit(sorted(telling)), max(most for *_, most in known)))
    found = F.flatten(F.transform(areas, lambda area: F.array_sort(notices(area), lambda a, b: b["before"] - a["before"])))
    matches = F.transform(found, lambda m: F.struct(m["line"].alias("line"), m["license"].alias("license"), m["score"].alias("score")))
    return (docs.select(F.col(id_col).alias("doc_id"), F.when(mentions, matches).otherwise(F.array().cast(match_type)).alias("matches"))
            .select("doc_id", F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["license"]))).alias("licenses"), "matches"))
