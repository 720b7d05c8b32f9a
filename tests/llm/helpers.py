"""Small tables that tests build, and plain Python versions of what operators compute."""

from __future__ import annotations

import random
import re
import string

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    """Made-up sentences of made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghilmnoprstu", k=draw.randint(2, 8))) for _ in range(words))


def documents(spark, texts, first_id: int = 1):
    """A table of documents with the columns of a corpus and one more that operators could clash with."""
    rows = [(first_id + k, t, "en", f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, DOCUMENTS).withColumn("component_id", F.lit("own")).withColumn("keep_id", F.lit("own"))


def odd_texts() -> list:
    """Null, empty, blank, tiny, repeated and very long texts."""
    return [None, "", " \n\t", "a", "A", "a", "line\n\nline\r\n", "é" * 50, prose(1) * 200, prose(2), prose(2).upper(), None]
