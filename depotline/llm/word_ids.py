"""Token ids of whole columns of texts, for vocabularies that work word by word.

Such a tokenizer drops white space, so a text's ids are those of its words
in order.  Each distinct word is tokenised once and then looked up.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from depotline.llm.packing import _byte_characters, encoder
from depotline.llm.words import slices

#: Words remembered from earlier texts; beyond that the memory starts anew.
REMEMBERED = 1_000_000
WORD_END = "</w>"
#: Letters that need no Unicode composition and have the same lower case everywhere.
LATIN = re.compile("[\x21-ɏ]+")


class WordEncoder:
    """Turns columns of texts into token ids, exactly as the ``tokenizers`` file given as JSON text does.

    Files whose BPE marks word ends and whose ids follow their merge order
    run in tiktoken for Latin letters: a space stands for the word end.
    Everything else runs in ``tokenizers``.  Names of special tokens within a
    text are plain text.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, steps = spec["model"], (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        if model.get("end_of_word_suffix") != WORD_END or steps[0].get("type") != "Split" or not steps[0].get("invert"):
            raise ValueError("this tokenizer does not work word by word")
        self.slow = encoder(tokenizer_json)
        vocabulary = model["vocab"]
        order = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        self.fast = None
        if order == sorted(order):
            import tiktoken

            of_character, special = _byte_characters(), {t["content"] for t in spec.get("added_tokens", [])}
            ranks = {bytes(of_character[c] for c in token.removesuffix(WORD_END)) + b" " * token.endswith(WORD_END): k
                     for token, k in vocabulary.items() if token not in special}
            self.fast = tiktoken.Encoding("words", pat_str="[^ ]* ", mergeable_ranks=ranks, special_tokens={})
            self.units = regex.compile(steps[0]["pattern"]["Regex"])
            self.bytes_of = np.zeros(max(ranks.values()) + 1, np.int64)
            self.bytes_of[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.begins, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Tokenise words that are new and remember their ids."""
        latin, others = [], []
        for word in words:
            easy = self.fast and word and ((word.isascii() and word.isprintable()) or LATIN.fullmatch(word))
            (latin if easy else others).append(word)
        # Words of letters alone are one unit each; others are split as the tokenizer does.
        split = [w if w.isalpha() else " ".join(self.units.findall(w)) for w in "\n".join(latin).lower().split("\n")] if latin else []
        text = pa.array(split, pa.string())
        ids = [self.fast.encode_to_numpy(" ".join(split) + " ", disallowed_special=()) if latin else np.zeros(0, np.uint32)]
        ends = np.cumsum(pc.binary_length(text).to_numpy() + 1, dtype=np.int64)
        sizes = [np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids[0]]), ends, "right"), prepend=0)] if latin else []
        for word in others:
            ids.append(self.slow(word))
            sizes.append(np.array([len(ids[-1])]))
        sizes = np.concatenate(sizes).astype(np.int64)
        self.known.update(zip(latin + others, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.begins = np.append(self.begins, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.concatenate([self.ids, *ids]).astype(np.uint32)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; null counts as empty."""
        out = []
        for part in slices(texts):
            # Any other white space within such a word is dropped by the tokenizer itself.
            listed = pc.ascii_split_whitespace(pc.fill_null(part, ""))
            coded = listed.flatten().dictionary_encode()
            words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            if len(self.known) + len(words) > REMEMBERED:
                self._forget()
            new = [w for w in words if w not in self.known]
            if new:
                self._learn(new)
            which = np.array([self.known[w] for w in words], np.int64)[coded.indices.to_numpy()]
            sizes = self.sizes[which]
            ends = np.cumsum(sizes)
            flat = self.ids[np.repeat(self.begins[which] - (ends - sizes), sizes) + np.arange(sizes.sum())]
            word_bounds = np.append(0, np.cumsum(pc.list_value_length(listed).to_numpy()))
            out += np.split(flat, np.append(0, ends)[word_bounds][1:-1])
        return out
