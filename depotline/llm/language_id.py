"""Language identification by a convolutional network over bytes, trained and run in numpy.

The network sees fixed windows of a text's bytes.  Filters of several
widths slide over a window, the strongest response of each filter is kept,
and a softmax layer turns those into chances of each language.  A text's
prediction is the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotline.llm.sampling import sample_per_label
from depotline.llm.words import LOWER, slices, text_bytes

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
POSITIONS = WINDOW_BYTES - max(WIDTHS) + 1
FILTERS = 12
#: Labelled documents per language, and windows of each, that the network learns from.
TRAINING_DOCUMENTS = 800
TRAINING_WINDOWS = 3
EPOCHS = 6
BATCH = 128
UNKNOWN = "und"


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each padded with zeros; each window's text and number of bytes."""
    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW_BYTES)
    starts = np.concatenate([[0], np.cumsum(counts)])
    padded = np.zeros(starts[-1] * WINDOW_BYTES, np.uint8)
    shift = np.repeat(starts[:-1] * WINDOW_BYTES - bounds[:-1], sizes)
    padded[np.arange(len(data)) + shift] = LOWER[data]
    text = np.repeat(np.arange(len(texts)), counts)
    filled = np.minimum(WINDOW_BYTES, sizes[text] - (np.arange(len(text)) - starts[text]) * WINDOW_BYTES)
    return padded.reshape(-1, WINDOW_BYTES), text, filled


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


@dataclass
class ByteNetwork:
    """``filters[i][k]`` holds the response of each filter of one width to each byte at its place ``k``."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 3) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        filters = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        weights = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        return cls(languages, filters, weights, np.zeros(len(languages), np.float32))

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Per width: window, position, filter."""
        for table in self.filters:
            total = table[0][windows[:, :POSITIONS]]
            for k in range(1, len(table)):
                total += table[k][windows[:, k:k + POSITIONS]]
            yield total

    @cached_property
    def pair_responses(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses of all filters to each pair of bytes at places 0 and 1, and at places 2 and 3."""
        padded = [np.concatenate([t, np.zeros((4 - len(t), 256, FILTERS), np.float32)]) for t in self.filters]
        pairs = [np.concatenate([t[k][:, None] + t[k + 1][None] for t in padded], axis=2) for k in (0, 2)]
        return pairs[0].reshape(65536, -1), pairs[1].reshape(65536, -1)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """Chance of each language for each window; two bytes are looked up at once."""
        first, second = self.pair_responses
        pairs = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        total = first[pairs[:, :POSITIONS]]
        total += second[pairs[:, 2:2 + POSITIONS]]
        return softmax(np.maximum(total.max(axis=1), 0) @ self.weights + self.bias)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy, in the order of ``parameters``."""
        best, pooled = [], []
        for r in self.responses(windows):
            best.append(r.argmax(axis=1))
            pooled.append(np.take_along_axis(r, best[-1][:, None], axis=1)[:, 0])
        hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
        error = softmax(hidden @ self.weights + self.bias)
        error[np.arange(len(truth)), truth] -= 1
        error /= len(truth)
        back = (error @ self.weights.T) * (hidden > 0)
        out = []
        for i, (table, at) in enumerate(zip(self.filters, best, strict=True)):
            slope, own = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
            for k in range(len(table)):
                np.add.at(slope[k], (np.take_along_axis(windows, at + k, axis=1), np.arange(FILTERS)), own)
            out.append(slope)
        return [*out, hidden.T @ error, error.sum(axis=0)]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]

    def fit(self, windows: np.ndarray, truth: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01, seed: int = 4) -> None:
        """Adam over shuffled batches."""
        draw, step = np.random.default_rng(seed), 0
        mean, square = ([np.zeros_like(p) for p in self.parameters] for _ in range(2))
        for _ in range(epochs):
            order = draw.permutation(len(truth))
            for low in range(0, len(order), BATCH):
                step += 1
                some = order[low:low + BATCH]
                for p, g, m, s in zip(self.parameters, self.gradients(windows[some], truth[some]), mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its chance for each text; without bytes, the first language with chance 0."""
        total = np.zeros((len(texts), len(self.languages)))
        windows, text, filled = windows_of(texts)
        for low in range(0, len(windows), BATCH):
            high = low + BATCH
            np.add.at(total, text[low:high], self.chances(windows[low:high]) * filled[low:high, None])
        best = total.argmax(axis=1)
        return [self.languages[k] for k in best], total[np.arange(len(best)), best] / np.maximum(total.sum(axis=1), 1)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "lang") -> ByteNetwork | None:
    """A network fitted to a bounded sample of labelled documents; None where no text has a label.

    About ``TRAINING_DOCUMENTS`` documents of each language give
    ``TRAINING_WINDOWS`` windows each, from evenly spaced places.
    """
    rows = labelled.where(F.length(F.trim(F.col(text_col))) > 0).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label).alias("label"))
    step = F.greatest(F.length("text") / TRAINING_WINDOWS, F.lit(1))
    cuts = F.array(*[F.substring("text", (step * k + 1).cast("int"), F.lit(WINDOW_BYTES)) for k in range(TRAINING_WINDOWS)])
    sample = sample_per_label(rows, "label", F.coalesce(F.col("id").cast("string"), F.col("text")), TRAINING_DOCUMENTS)
    found = sample.select("label", F.explode(F.array_distinct(cuts)).alias("cut")).where("cut <> ''").toArrow()
    if not len(found):
        return None
    found = found.sort_by([("label", "ascending"), ("cut", "ascending")]).combine_chunks()
    names = found["label"].to_pylist()
    languages = sorted(set(names))
    windows, text, _ = windows_of(found["cut"].combine_chunks())
    truth = np.array([languages.index(n) for n in names])[text]
    network = ByteNetwork.new(languages)
    network.fit(windows, truth)
    return network


def identify(docs: DataFrame, network: ByteNetwork | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred`` and ``score`` (0 to 1), from its whole text and nothing else.

    Texts that are null or have no letter, and all texts where there is no
    network, are ``und`` with score 0.
    """
    @F.arrow_udf(T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())]))
    def predicted(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for part in slices(texts):
            names, chances = network.predict(part) if network else ([UNKNOWN] * len(part), np.zeros(len(part)))
            languages += names
            scores.append(chances)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["lang", "score"])

    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), readable.alias("_readable"), predicted(F.col(text_col)).alias("_p"))
    return rows.select("doc_id", F.when(F.col("_readable"), F.col("_p.lang")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("_readable"), F.col("_p.score")).otherwise(0.0).alias("score"))
