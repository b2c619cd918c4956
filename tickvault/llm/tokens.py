"""Token ids of whole texts, with each distinct piece encoded once per worker process.

The ids are the same as those of the whole text, at a fraction of the time. A
text that contains a token added to the vocabulary, such as an end mark, is
encoded whole, as a cut could go through the mark.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickvault.llm.pieces import PieceMemory

END = 2                    # id that ends every document


class WordEncoder:
    """Encodes texts with the tokenizer file at ``path``; none are added, and those in the text keep their ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = PieceMemory(self._encode)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_all(self, texts: pa.Array | Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text, null as empty, each ended by ``END``."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        marked = np.zeros(len(texts), bool)
        for mark in self.added:      # without regard to case, as some are looked for in the normalized text
            marked |= pc.match_substring(texts, mark, ignore_case=True).fill_null(False).to_numpy(zero_copy_only=False)
        cut = pc.if_else(pa.array(marked), None, texts) if marked.any() else texts
        ids, ends = self.memory.text_ids(cut)
        ids = np.insert(ids, ends, END).astype("<u4", copy=False)
        found = np.split(ids, ends[:-1] + np.arange(1, len(ends))) if len(ends) else []
        where = np.flatnonzero(marked).tolist()
        for i, whole in zip(where, self._encode([texts[i].as_py() for i in where])):
            found[i] = np.array([*whole, END], "<u4")
        return found


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a worker process runs, so that later ones know most pieces.

    It stays on the task's own core: each thread of the tokenizer would keep memory of its own.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)
