"""Token ids of whole text columns, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

from settlecast.llm.text import LOWER, Slice, spans

END_ID = 2
MEMO_WORDS = 2_000_000       # words whose ids a task remembers

_SPACE = np.zeros(256, dtype=bool)
_SPACE[9:14] = _SPACE[32] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b",.:;!?")] = True


def vocabulary_text(vocabulary_file: str | None = None) -> str:
    """The content of a vocabulary file; by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(vocabulary_file, encoding="utf-8") as file:
        return file.read()


class WordIds:
    """Token ids of whole texts.

    With a vocabulary that ignores case and drops white space, tokens never
    cross a space, nor the place between a letter and a following stop.  A
    text's ids are then those of its parts in a row, and each different part is
    tokenized once and remembered.  With any other vocabulary every text is
    tokenized as a whole."""

    def __init__(self, vocabulary: str, memo_words: int = MEMO_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.by_word = words_stand_alone(vocabulary)
        self.limit = memo_words
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.counts = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode(self, piece: Slice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents of a slice in a row, and where each document's begin."""
        data, raw = piece.data, piece.data.tobytes()
        if not self.by_word:
            return self._whole(raw, piece.offsets)
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = _STOP[data[1:]] & _LETTER[data[:-1]]
        text = data if b"<|" in raw else LOWER[data]      # special tokens are told apart by case
        parts = spans(~_SPACE[data], text, piece.offsets, cuts)
        keys, sample, which = np.unique(parts.hashes, return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self.forget()
        self._learn(keys, sample, parts, raw)
        at = np.searchsorted(self.keys, keys)[which]
        counts, starts = self.counts[at], self.starts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[parts.per_doc]

    def _whole(self, raw: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(offsets[:-1], offsets[1:])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.concatenate([[0], np.cumsum([len(ids) for ids in found])]).astype(np.int64)
        return np.fromiter((i for ids in found for i in ids), dtype=np.uint32, count=int(ends[-1])), ends

    def _learn(self, keys, sample, parts, raw) -> None:
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if known.all():
            return
        keys, sample = keys[~known], sample[~known]
        new = [raw[a:b].decode("utf-8", "replace") for a, b in zip(parts.starts[sample], parts.ends[sample])]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter((i for own in found for i in own), dtype=np.uint32, count=int(counts.sum()))
        starts = len(self.ids) + np.concatenate([[0], np.cumsum(counts)[:-1]])
        order = np.argsort(np.concatenate([self.keys, keys]), kind="stable")
        self.keys = np.concatenate([self.keys, keys])[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.counts = np.concatenate([self.counts, counts])[order]
        self.ids = np.concatenate([self.ids, ids])


def words_stand_alone(vocabulary: str) -> bool:
    """Whether a ``tokenizers`` file lowers case and keeps only what stands between white space."""
    parts = json.loads(vocabulary)
    normalizer, splitter = parts["normalizer"] or {}, parts["pre_tokenizer"] or {}
    lowers = any(step["type"] == "Lowercase" for step in normalizer.get("normalizers", [normalizer]) if step)
    first = splitter.get("pretokenizers", [splitter])[0]
    return lowers and first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]


@lru_cache(maxsize=1)
def word_ids(vocabulary: str) -> WordIds:
    """Kept in the worker, so later tasks know the words of earlier ones."""
    return WordIds(vocabulary)
