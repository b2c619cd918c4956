"""Byte-level BPE by dynamic programming over the prefixes of a text.

Exactly one token can end the encoding of a given byte string. A table holds
that token for every prefix of a piece of text; the encoding is read from it
backwards. A token may end a prefix if it and the last token before it stay
apart when their bytes are merged alone, so each entry depends on a few entries
before it. Bytes can therefore be appended without touching what is there, and
after an edit the table is recomputed only until it agrees with the old one.
"""

from __future__ import annotations

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickvault.llm.pieces import PieceMemory, cut_places

# pieces that are encoded separately, for vocabularies of this family
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PAIRS = 2_000_000          # remembered answers on whether two tokens stay apart
REACH = 1024               # bytes first searched for a cut on either side of an edit


class Vocabulary:
    """Tokens as bytes with their ids; pairs with lower ids are merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.endings: dict[bytes, int] = {}        # every ending of a token: its own id, or -1
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for start in range(len(token)):
                self.endings.setdefault(token[start:], -1)
        self.endings.update(ranks)
        self.longest = max(map(len, ranks))
        self.apart: dict[tuple[int, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Plain byte-pair merging, lowest id first, leftmost among equals."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.tokens)) for a, b in zip(parts, parts[1:])]
            low = min(ranks)
            if low == len(self.tokens):
                break
            i = ranks.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def stay_apart(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` in an encoding; -1 stands for the start."""
        if len(self.apart) > PAIRS:
            self.apart.clear()
        pair = [token] if before < 0 else [before, token]
        answer = self.apart[before, token] = self.merge(b"".join(self.tokens[t] for t in pair)) == pair
        return answer


class PrefixTable:
    """The last token of the encoding of every prefix of ``data``."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; entries for what was there stay as they are."""
        data = self.data = self.data + more
        last, endings, apart = self.last, self.vocabulary.endings, self.vocabulary.apart
        for end in range(len(last) + 1, len(data) + 1):
            start = end - 1
            found = []
            while start >= 0 and (token := endings.get(data[start:end])) is not None:
                if token >= 0:
                    found.append((last[start - 1] if start else -1, token))
                start -= 1
            for pair in reversed(found):
                known = apart.get(pair)
                if known or known is None and self.vocabulary.stay_apart(*pair):
                    last.append(pair[1])
                    break
            else:
                raise ValueError(f"no token for byte {data[end - 1]}")

    def cut(self, size: int) -> None:
        """Keep the first ``size`` bytes."""
        self.data = self.data[:size]
        del self.last[size:]

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of the bytes from ``start`` to before ``stop``; returns how many entries were worked out."""
        tail, old = self.data[stop:], self.last[stop:]
        self.cut(start)
        self.append(new)
        longest, same, done = self.vocabulary.longest, 0, 0
        while done < len(tail) and same < longest:
            self.append(tail[done:done + 1])
            same = same + 1 if self.last[-1] == old[done] else 0
            done += 1
        self.data += tail[done:]
        self.last += old[done:]
        return len(new) + done

    def ids(self) -> list[int]:
        """The encoding of all of ``data``."""
        whole = self.vocabulary.ranks.get(self.data)
        if whole is not None:
            return [whole]
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at - 1])
            at -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class ByteBpe:
    """Encodes and decodes texts with a file of ranks: a token in base64 and its id on each line."""

    def __init__(self, path: str, split: str = SPLIT):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.vocabulary = Vocabulary(ranks)
        self.tokens = pa.array(self.vocabulary.tokens, pa.large_binary())
        self.sizes = np.array([len(t) for t in self.vocabulary.tokens], np.int64)
        self.split = regex.compile(split)
        self.memory = PieceMemory(self._encode)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; texts are taken in order, so that neighbours share the table of their common start."""
        table, found = PrefixTable(self.vocabulary), [[] for _ in texts]
        for i in sorted(range(len(texts)), key=texts.__getitem__):
            for part in self.split.findall(texts[i]):
                data = part.encode("utf-8", "surrogatepass")
                same = len(os.path.commonprefix([data, table.data]))
                table.cut(same)
                table.append(data[same:])
                found[i] += table.ids()
        return found

    def encode(self, text: str) -> list[int]:
        return self._encode([text])[0]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))

    def edit(self, data: bytes, ids: list[int], start: int, stop: int, new: bytes) -> list[int]:
        """The ids of UTF-8 ``data`` with ``new`` in place of bytes ``start`` to ``stop``.

        ``ids`` are those of ``data``. Only the text between the nearest cuts
        around the edit is encoded; an append is an edit at the end.
        """
        reach = REACH
        while True:
            low, high = max(0, start - reach), min(len(data), stop + reach)
            left = cut_places(np.frombuffer(data, np.uint8)[low:start])
            right = cut_places(np.frombuffer(data, np.uint8)[stop:high])
            right = right[right >= 3]                       # a cut looks at three bytes before it
            if (len(left) or not low) and (len(right) or high == len(data)):
                break
            reach *= 4
        low = low + int(left[-1]) if len(left) else 0
        high = stop + int(right[0]) if len(right) else len(data)
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])
        before, after = np.searchsorted(ends, [low, high])
        middle = (data[low:start] + new + data[stop:high]).decode("utf-8", "surrogatepass")
        return [*ids[:before], *self.encode(middle), *ids[after:]]


@cache
def _shared(path: str) -> ByteBpe:
    """One encoder for all tasks that a worker process runs, so that later ones know most pieces."""
    return ByteBpe(path)


def encode_text(text: Column | str, path: str) -> Column:
    """The ids of each whole text as an array of int; a null text has none."""
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = _shared(path).memory.text_ids(texts)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids.view(np.int32)))
    return F.arrow_udf(encode, "array<int>")(text)


def decode_ids(ids: Column | str, path: str) -> Column:
    """The bytes that an array of ids stands for; null for null."""
    def decode(arrays: pa.Array) -> pa.Array:
        # taking tokens lays their bytes side by side, so only the ends of the texts are left to find
        tokens = _shared(path).tokens.take(arrays.flatten())
        ends = np.concatenate([[0], np.cumsum(arrays.value_lengths().fill_null(0).to_numpy())])
        _, offsets, data = tokens.buffers()
        places = np.frombuffer(offsets, np.int64, len(tokens) + 1) if len(tokens) else np.zeros(1, np.int64)
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(arrays), [None, pa.py_buffer(places[ends]), data])
        return pc.if_else(arrays.is_valid(), texts, None).cast(pa.binary())
    return F.arrow_udf(decode, "binary")(ids)
