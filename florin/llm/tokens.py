"""Token ids of whole texts with a public tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from florin.llm.words import Words, text_bytes, word_hashes

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[*range(9, 14), 32]] = True
#: The last two and three bytes of Unicode's other white space.
_TWO_BYTES = np.array([0xC285, 0xC2A0])
_THREE_BYTES = np.array([0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])
#: Between words that are encoded in one go: no word that holds it is among them.
_MARK = b" \0"
_AT_ONCE = 20_000
#: Most pieces and ids that are remembered.
_SLOTS, _ROOM, _U = 1 << 22, 1 << 24, np.uint64


def _after_other_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which places from the third on follow white space outside ASCII."""
    last = np.where(at > 2, data.take(at - 1, mode="clip"), 0).astype(np.int64)
    two = last | np.where(at > 2, data.take(at - 2, mode="clip"), 0).astype(np.int64) << 8
    three = two | np.where(at > 2, data.take(at - 3, mode="clip"), 0).astype(np.int64) << 16
    odd = last >= 0x80
    odd[odd] = np.isin(two[odd], _TWO_BYTES) | np.isin(three[odd], _THREE_BYTES)
    return odd


def split_pieces(texts: pa.Array) -> Words:
    """Words with the white space before them, or white space at a text's end; together they are the whole texts.

    No token of the supported tokenizers spans the start of a run of white space, so each piece has ids of its own.
    """
    data, bounds = text_bytes(texts)
    space = _IS_SPACE[data]
    begin = space.copy()
    begin[1:] &= ~space[:-1]
    at = np.flatnonzero(begin)
    # a run may also start with white space outside ASCII
    begin[at[_after_other_space(data, at) | (at < 3)]] = False
    begin[bounds[:-1][np.diff(bounds) > 0]] = True
    begins = np.flatnonzero(begin)
    return Words(data, begins, np.append(begins[1:], len(data))[:len(begins)], np.searchsorted(begins, bounds), bounds)


def _cut(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]


class _Memory:
    """A tokenizer, and the ids of pieces it has encoded, found by the pieces' hashes."""

    def __init__(self, content: str):
        # Spark already runs one task for each core; the tokenizer's own threads would only wait for one.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._tokenizer.encode_special_tokens = True
        self._mark, self._lengths = self._encoded([_MARK])[0], self._byte_lengths(json.loads(content))
        self._forget()

    def _byte_lengths(self, parts: dict) -> np.ndarray | None:
        """How many bytes of text each id stands for, where ids stand for all bytes as they are."""
        whole = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if parts.get("normalizer") or not whole.items() <= (parts.get("pre_tokenizer") or {}).items() or parts["model"].get("end_of_word_suffix"):
            return None
        lengths = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, n in self._tokenizer.get_vocab().items():
            lengths[n] = len(token)
        return lengths

    def _forget(self) -> None:
        # a piece has one slot only, from which the next piece with that slot drives it out
        self.hashes, self.begins, self.sizes = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.uint32), np.zeros(_SLOTS, np.uint32)
        self.ids, self.end = np.empty(_ROOM, np.uint32), 0

    def _encoded(self, pieces: list[bytes]) -> list[np.ndarray]:
        found = self._tokenizer.encode_batch_fast([p.decode() for p in pieces], add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def with_special_tokens(self, texts: pa.Array) -> dict[int, bytes]:
        """The ids of the texts that hold a special token's string, which becomes that token, by their places."""
        found = np.zeros(len(texts), bool)
        for string in self._special:
            found |= pc.match_substring(texts, string).fill_null(False).to_numpy(zero_copy_only=False)
        self._tokenizer.encode_special_tokens = False
        try:
            return {n: self._encoded([texts[n].as_py().encode()])[0].astype("<u4").tobytes() for n in np.flatnonzero(found).tolist()}
        finally:
            self._tokenizer.encode_special_tokens = True

    def _encoded_together(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of pieces that start with white space and don't end with it, and how many each piece has."""
        if self._lengths is not None:
            after = np.cumsum(ends - begins)
            ids = self._encoded([data[np.repeat(ends - after, ends - begins) + np.arange(after[-1])].tobytes()])[0]
            return ids, np.diff(np.searchsorted(np.cumsum(self._lengths[ids]), after) + 1, prepend=0)
        ids = self._encoded([b"".join(piece + _MARK for piece in _cut(data, begins, ends))])[0]
        after = np.flatnonzero(ids == self._mark[-1]) + 1
        kept = np.ones(len(ids), bool)
        for n in range(1, len(self._mark) + 1):
            kept[after - n] = False
        return ids[kept], np.diff(after, prepend=0) - len(self._mark)

    def make_room(self, n: int) -> None:
        """For the ids of texts of ``n`` bytes. If there is none, all pieces are forgotten."""
        if self.end + n > len(self.ids):
            self._forget()

    def learn(self, hashes: np.ndarray, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode different pieces and keep their ids; returns where these begin, and how many each piece has."""
        zeros = np.flatnonzero(data == 0)
        together = _IS_SPACE[data[begin]] & ~_IS_SPACE[data[end - 1]] & ~_after_other_space(data, end) & (end > 2)
        together &= np.searchsorted(zeros, begin) == np.searchsorted(zeros, end)
        first, alone = np.flatnonzero(together), np.flatnonzero(~together)
        ids, sizes = [], np.zeros(len(hashes), np.int64)
        for at in range(0, len(first), _AT_ONCE):
            own = first[at:at + _AT_ONCE]
            found, sizes[own] = self._encoded_together(data, begin[own], end[own])
            ids.append(found)
        own = self._encoded(_cut(data, begin[alone], end[alone]))
        sizes[alone] = [len(i) for i in own]
        ids, order = np.concatenate([*ids, *own]), np.concatenate([first, alone])
        begins = np.empty(len(hashes), np.int64)
        begins[order] = self.end + np.cumsum(sizes[order]) - sizes[order]
        if self.end + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(len(ids), np.uint32)])
        self.ids[self.end:self.end + len(ids)] = ids
        self.end += len(ids)
        slots = hashes % _U(_SLOTS)
        _, last = np.unique(slots[::-1], return_index=True)
        last = len(slots) - 1 - last
        self.hashes[slots[last]], self.begins[slots[last]], self.sizes[slots[last]] = hashes[last], begins[last], sizes[last]
        return begins, sizes

    def find(self, pieces: Words) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece begin, and how many it has; unknown pieces are learned."""
        hashes = word_hashes(pieces)
        slots = hashes % _U(_SLOTS)
        begins, sizes = self.begins.take(slots).astype(np.int64), self.sizes.take(slots).astype(np.int64)
        new = np.flatnonzero((self.hashes.take(slots) != hashes) | (sizes == 0))
        if len(new):
            different, first, place = np.unique(hashes[new], return_index=True, return_inverse=True)
            own_begins, own_sizes = self.learn(different, pieces.data, pieces.begins[new[first]], pieces.ends[new[first]])
            begins[new], sizes[new] = own_begins[place], own_sizes[place]
        return begins, sizes


#: Kept between the tasks that a Python worker runs.
_memory = lru_cache(maxsize=1)(_Memory)


class TokenEncoder:
    """Encodes texts word by word and remembers the words' ids, as most words come again.

    Takes the content of a ``tokenizers`` file, so that only the driver has to read it.
    No special tokens are added. Texts that hold the string of one get its id there, as the
    tokenizer does by default; these few are encoded whole.
    """

    def __init__(self, content: str):
        self._content = content

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null is an empty text."""
        memory, pieces = _memory(self._content), split_pieces(texts)
        memory.make_room(len(pieces.data))
        begins, sizes = memory.find(pieces)
        ends = np.cumsum(sizes)
        ids = memory.ids.take(np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)).astype("<u4").tobytes()
        ends = np.concatenate(([0], ends))[pieces.first] * 4
        special = memory.with_special_tokens(texts)
        return [special[n] if n in special else ids[a:b] for n, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist()))]


def read_tokenizer(path: str) -> TokenEncoder:
    with open(path, encoding="utf-8") as file:
        return TokenEncoder(file.read())
