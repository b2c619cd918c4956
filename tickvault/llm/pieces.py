"""Cut texts into pieces that tokenizers treat alone, and encode each distinct piece once.

Public tokenizers split a text before they merge, and always between a word and
the space, line end or ASCII punctuation behind it. Texts are cut at such places
with numpy, straight on the bytes of an Arrow column. Arrow numbers the distinct
pieces, so that only pieces not met before need an encoder; the ids of all
others are gathered in bulk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 1_000_000     # pieces kept before the memory starts anew
AT_ONCE = 1 << 14          # new pieces encoded in one call, as each takes far more memory there than its ids do

OTHER, LETTER, SIGN, QUOTE, SPACE, LINE_END = range(6)


def _kinds() -> np.ndarray:
    """The kind of each byte; bytes outside ASCII are ``OTHER`` until a letter is recognised."""
    kinds = np.full(256, OTHER, np.uint8)
    for code in range(33, 127):
        kinds[code] = LETTER if chr(code).isalnum() else SIGN
    kinds[ord("'")], kinds[ord(" ")], kinds[ord("\n")] = QUOTE, SPACE, LINE_END
    return kinds


def _borders() -> np.ndarray:
    """Whether a cut lies between two neighbouring kinds; a quote may start an ending such as 's."""
    cut = np.zeros((6, 6), bool)
    cut[[LETTER, SIGN, QUOTE], SPACE] = cut[[LETTER, SIGN, QUOTE], LINE_END] = True
    cut[LETTER, [SIGN, QUOTE]] = cut[SIGN, LETTER] = True
    return cut.ravel()


KINDS, BORDERS = _kinds(), _borders()


def cut_places(data: np.ndarray) -> np.ndarray:
    """Byte positions inside UTF-8 ``data`` where no tokenizer joins what stands left and right."""
    kinds = KINDS[data]
    high = np.flatnonzero(data >= 0x80)
    high = high[high > 0]
    lead, last = data[high - 1], data[high]
    # Latin and Cyrillic letters of two bytes; not the signs U+00D7 and U+00F7, nor U+0130, which lower-cases to two
    letter = (((lead == 0xC3) & (last != 0x97) & (last != 0xB7)) | ((lead == 0xC4) & (last != 0xB0))
              | (lead == 0xC5) | (lead == 0xD0) | (lead == 0xD1))
    kinds[high[letter]] = LETTER
    cut = BORDERS[kinds[:-1] * np.uint8(6) + kinds[1:]]
    ends = np.flatnonzero(kinds[1:-1] == LINE_END) + 1        # a single line end stands alone
    seen = lambda kind: (kind == LETTER) | (kind == SIGN) | (kind == QUOTE)
    ends = ends[seen(kinds[ends - 1]) & seen(kinds[ends + 1]) & (data[ends + 1] < 0x80)]
    cut[ends] = True
    return np.flatnonzero(cut) + 1


class PieceMemory:
    """Encodes texts piece by piece with ``encode``, which takes new pieces and returns the ids of each."""

    def __init__(self, encode: Callable[[list[str]], list[Sequence[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _number(self, pieces: pa.Array) -> np.ndarray:
        """The place of each distinct piece in the memory, which learns those it does not know."""
        if len(self.known) > REMEMBERED:
            self._forget()
        places = pc.index_in(pieces, value_set=self.known).fill_null(-1).to_numpy(zero_copy_only=False).copy()
        new = np.flatnonzero(places < 0)
        if len(new):
            learned = pieces.take(pa.array(new))
            sizes, ids = [], [self.ids]
            for at in range(0, len(new), AT_ONCE):
                found = self.encode(learned.slice(at, AT_ONCE).to_pylist())
                sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
                ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
            places[new] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, learned])
            self.ids = np.concatenate(ids)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])
        return places

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends among them; null is empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        if first == last:
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        places = np.zeros(last - first + 1, bool)
        places[cut_places(np.frombuffer(data, np.uint8)[first:last])] = True
        places[offsets - first] = True
        starts = np.flatnonzero(places)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts + first), data).dictionary_encode()
        number = self._number(pieces.dictionary)[pieces.indices.to_numpy()]
        begin, size = self.ends[number], self.ends[number + 1] - self.ends[number]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(starts, offsets[1:] - first)]
