"""Token ids in compressed files: an adaptive range coder over mixed predictions.

A file row is a chunk of whole documents in order, coded in blocks of at most ``BLOCK`` ids.
Each block starts with a fresh model, has its own checksum and can be decoded by itself.
A block's ids are cut into up to ``_LANES`` stretches, which numpy codes side by side.

The next id is predicted by what mostly followed the last two ids (order 2) and the last id
(order 1) before. The chances of both guesses are mixed: they are learned for each pair of
degrees to which the guesses came true so far. Ids that neither foresaw are coded by how
often each id came unforeseen (order 0). The model learns from all stretches together, each
time their coded part has grown fourfold.

Documents without text have only their end id. Rows are written in ascending order of id,
nulls first; repeated ids keep no special order. A damaged block raises an error.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructField, StructType

from florin.llm.storage import written
from florin.llm.tokens import TokenEncoder
from florin.llm.words import slices

BLOCK = 1 << 20
#: A stretch has this many ids or more, unless its block is shorter.
_LANES, _STRETCH = 4096, 256
#: Chances are parts of 2**16 for the guesses, and of 2**20 for ids by themselves.
_GUESS_BITS, _ID_BITS, _SLOT_BITS, _DEGREES = 16, 20, 17, 16
_LOW, _U = np.uint64((1 << 32) - 1), np.uint64


class _Writer:
    """Range coder with 48 bits of state for each stretch; carries are settled at the end."""

    def __init__(self, lanes: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 48) - 1, np.uint64)
        self.lanes, self.words, self.owners = np.arange(lanes, dtype=np.uint16), [], []

    def put(self, begin: np.ndarray, size: np.ndarray, bits: int, own: np.ndarray | slice = slice(None)) -> None:
        step = self.range[own] >> _U(bits)
        low, room = self.low[own] + step * begin, step * size
        full = room <= _LOW
        shift = full * _U(16)
        at = np.flatnonzero(full)
        self.words.append(low.take(at) >> _U(32))
        self.owners.append(self.lanes[own].take(at))
        self.low[own], self.range[own] = np.where(full, low & _LOW, low) << shift, room << shift
        again = np.flatnonzero(self.range <= _LOW)
        if len(again):
            self.put(_U(0), _U(1), 0, again)

    def close(self) -> bytes:
        """How many 16-bit words each stretch has, and all words."""
        self.low += _U(0xFFFF)
        for _ in range(2):
            self.words.append(self.low >> _U(32))
            self.owners.append(self.lanes)
            self.low = (self.low & _LOW) << _U(16)
        owners = np.concatenate(self.owners)
        words = np.concatenate(self.words)[np.argsort(owners, kind="stable")].astype(np.uint32)
        over = np.flatnonzero(words >> 16)
        while len(over):
            words[over - 1] += words[over] >> 16
            words[over] &= 0xFFFF
            over = over[words[over - 1] >> 16 > 0] - 1
        return np.concatenate([np.bincount(owners), words]).astype("<u2").tobytes()


class _Reader:
    def __init__(self, block: bytes, lanes: int):
        data = np.frombuffer(block, "<u2")
        self.words, self.at = np.append(data[lanes:], np.zeros(4)).astype(np.uint64), np.cumsum(data[:lanes], dtype=np.int64) - data[:lanes]
        self.code = self._next() << _U(32) | self._next() << _U(16) | self._next()
        self.range = np.full(lanes, (1 << 48) - 1, np.uint64)

    def _next(self) -> np.ndarray:
        self.at += 1
        return self.words.take(self.at - 1, mode="clip")

    def peek(self, bits: int, own: np.ndarray | slice = slice(None)) -> np.ndarray:
        self.step = self.range[own] >> _U(bits)
        # exact: a quotient below 2**20 of a number below 2**32 is told from the next one by 53 bits
        return (self.code[own] / self.step).astype(np.int64)

    def take(self, begin: np.ndarray, size: np.ndarray, own: np.ndarray | slice = slice(None)) -> None:
        code, room, at = self.code[own] - self.step * begin, self.step * size, self.at[own]
        full = room <= _LOW
        shift = full * _U(16)
        self.code[own] = code << shift | self.words.take(at, mode="clip") * full
        self.range[own], self.at[own] = room << shift, at + full
        again = np.flatnonzero(self.range <= _LOW)
        if len(again):
            self.step = self.range[again]
            self.take(_U(0), _U(1), again)


class _Guesses:
    """For each context, the id that mostly followed it, and how surely."""

    def __init__(self, bits: int):
        self.ids, self.right, self.seen = np.zeros(1 << bits, np.uint16), np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int32)
        self.packed = np.zeros(1 << bits, np.uint32)

    def learn(self, context: np.ndarray, ids: np.ndarray) -> None:
        n, new = len(self.ids), self.ids.copy()
        new[context] = ids
        self.seen += np.bincount(context, minlength=n)
        self.right += np.bincount(context[self.ids.take(context) == ids], minlength=n)
        new_right = np.bincount(context[new.take(context) == ids], minlength=n).astype(np.int32)
        better = new_right > self.right
        np.copyto(self.ids, new, where=better)
        np.copyto(self.right, new_right, where=better)
        often = (self.right > 1).astype(np.uint32) + (self.right > 3) + (self.right > 15)
        share = (4 * self.right > self.seen).astype(np.uint32) + (2 * self.right > self.seen) + (8 * self.right > 7 * self.seen)
        self.packed = self.ids | (often << 2 | share) << 16


class _Model:
    """What the ids of a block so far tell about the next ones; writer and reader learn the same."""

    def __init__(self):
        self.guesses = _Guesses(_SLOT_BITS), _Guesses(16)
        self.came, self.unforeseen = np.tile([0.4, 0.2, 0.4], (2 * _DEGREES ** 2, 1)), np.zeros(1 << 16, np.int64)
        self._settle()

    def _settle(self) -> None:
        sums = np.cumsum(self.came, axis=1)
        ends = (sums[:, :2] / sums[:, 2:] * ((1 << _GUESS_BITS) - 3)).astype(np.uint64) + np.array([1, 2], np.uint64)
        self.first, self.second = ends[:, 0].copy(), ends[:, 1].copy()
        size = self.unforeseen * ((1 << _ID_BITS) - (1 << 16)) // max(int(self.unforeseen.sum()), 1) + 1
        size[np.argmax(size)] += (1 << _ID_BITS) - size.sum()
        self.size = size.astype(np.uint64)
        self.begin = np.cumsum(self.size) - self.size

    def ids_by_place(self) -> np.ndarray:
        return np.repeat(np.arange(1 << 16, dtype=np.uint16), self.size.astype(np.int64))

    def _contexts(self, last: np.ndarray, older: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (last * np.uint32(0x9E3779B1) + older * np.uint32(0x85EBCA6B)) >> np.uint32(32 - _SLOT_BITS), last

    def predict(self, last: np.ndarray, older: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids guessed by order 2 and order 1, and how sure both are, with whether they agree."""
        two, one = (guesses.packed.take(context) for guesses, context in zip(self.guesses, self._contexts(last, older)))
        return two & 0xFFFF, one & 0xFFFF, two >> 16 << 5 | one >> 16 << 1 | ((two ^ one) & 0xFFFF == 0)

    def learn(self, ids: np.ndarray, last: np.ndarray, older: np.ndarray, sure: np.ndarray, came: np.ndarray) -> None:
        """``came`` is 0 or 1 where the first or second guess was right, else 2."""
        self.came += np.bincount(sure * np.uint32(3) + came, minlength=self.came.size).reshape(-1, 3)
        self.unforeseen += np.bincount(ids[came == 2], minlength=1 << 16)
        for guesses, context in zip(self.guesses, self._contexts(last, older)):
            guesses.learn(context, ids)
        self._settle()


def _layout(n: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Room for ``n`` ids, a column for each stretch below two rows of zeros, and the rows between which the model learns."""
    lanes = min(max(n // _STRETCH, 1), _LANES)
    rows, ends = np.zeros((-(-n // lanes) + 2, lanes), np.uint32), [2]
    while ends[-1] < len(rows):
        ends.append(min(4 * ends[-1] - 5, len(rows)))
    return rows, list(zip(ends, ends[1:]))


def _neighbours(rows: np.ndarray, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of these rows, the ones before them, and the ones before those."""
    return rows[begin:end].ravel(), rows[begin - 1:end - 1].ravel(), rows[begin - 2:end - 2].ravel()


def _encode_block(ids: np.ndarray) -> bytes:
    rows, parts = _layout(len(ids))
    lanes = rows.shape[1]
    rows[2:] = np.append(ids, np.zeros(rows[2:].size - len(ids), np.uint32)).reshape(lanes, -1).T
    model, writer = _Model(), _Writer(lanes)
    for begin, end in parts:
        value, last, older = _neighbours(rows, begin, end)
        first, second, sure = model.predict(last, older)
        came = np.where(value == first, np.uint8(0), np.where(value == second, np.uint8(1), np.uint8(2)))
        bounds = np.stack([np.zeros(len(model.first), np.uint64), model.first, model.second, np.full(len(model.first), 1 << _GUESS_BITS, np.uint64)], axis=1).ravel()
        at = sure << 2 | came
        low = bounds.take(at)
        size, low, came_by_row = (a.reshape(-1, lanes) for a in (bounds.take(at + 1) - low, low, came))
        for row in range(end - begin):
            writer.put(low[row], size[row], _GUESS_BITS)
            own = np.flatnonzero(came_by_row[row] == 2)
            new = rows[begin + row].take(own)
            writer.put(model.begin.take(new), model.size.take(new), _ID_BITS, own)
        if end < len(rows):
            model.learn(value, last, older, sure, came)
    return writer.close()


def _decode_block(block: bytes, n: int) -> np.ndarray:
    rows, parts = _layout(n)
    model, reader = _Model(), _Reader(block, rows.shape[1])
    sure, came = np.zeros(rows.shape, np.uint32), np.zeros(rows.shape, np.uint8)
    for begin, end in parts:
        by_place = model.ids_by_place()
        for row in range(begin, end):
            first, second, sure[row] = model.predict(rows[row - 1], rows[row - 2])
            a, b = model.first.take(sure[row]), model.second.take(sure[row])
            place = reader.peek(_GUESS_BITS).view(np.uint64)
            not_first, neither = place >= a, place >= b
            low = np.where(neither, b, a * not_first)
            reader.take(low, np.where(neither, _U(1 << _GUESS_BITS), np.where(not_first, b, a)) - low)
            rows[row], came[row] = np.where(not_first, second, first), not_first.view(np.uint8) + neither
            own = np.flatnonzero(neither)
            new = by_place.take(reader.peek(_ID_BITS, own), mode="clip")
            reader.take(model.begin.take(new), model.size.take(new), own)
            rows[row, own] = new
        if end < len(rows):
            model.learn(*_neighbours(rows, begin, end), sure[begin:end].ravel(), came[begin:end].ravel())
    return rows[2:].T.ravel()[:n]


def encode(ids: np.ndarray) -> list[bytes]:
    """Code ids below 2**16 in blocks."""
    return [_encode_block(ids[at:at + BLOCK].astype(np.uint32)) for at in range(0, len(ids), BLOCK)]


def decode(blocks: list[bytes], n: int) -> np.ndarray:
    """The ``n`` ids of all blocks."""
    return np.concatenate([np.zeros(0, np.uint32), *(_decode_block(block, min(BLOCK, n - k * BLOCK)) for k, block in enumerate(blocks))])


def write_tokens(docs: DataFrame, encoder: TokenEncoder, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the ids of all documents, each closed by ``end_id``, in ascending order of document id."""
    id_type = docs.schema[id_column].dataType
    schema = f"part int, chunk int, ids array<{id_type.simpleString()}>, sizes array<int>, checksums array<long>, blocks array<binary>"
    arrow_id, end = to_arrow_type(id_type), end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for chunk, rows in enumerate(slices(batches, "text", 1 << 21)):
            texts = [ids + end for ids in encoder.encode(rows.column("text"))]
            ids = np.frombuffer(b"".join(texts), "<u4")
            sums = [zlib.crc32(ids[at:at + BLOCK].tobytes()) for at in range(0, len(ids), BLOCK)]
            yield pa.record_batch({
                "part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                "ids": pa.array([rows.column("id").to_pylist()], pa.list_(arrow_id)), "sizes": pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int32())),
                "checksums": pa.array([sums], pa.list_(pa.int64())), "blocks": pa.array([encode(ids)], pa.list_(pa.binary()))})

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return written(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, schema), "token-files", rows_per_file=64)


def read_tokens(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every document with ``start`` (ids of all documents before it), ``n_tokens`` and its ``tokens`` as packed 32-bit integers."""
    id_field = files.schema["ids"].dataType.elementType
    schema = StructType([StructField(id_column, id_field), StructField("start", LongType()), StructField("n_tokens", LongType())]).add("tokens", "binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(n, 1).to_pylist()[0] for batch in batches for n in range(batch.num_rows)):
            ends = np.cumsum(row["sizes"])
            ids = decode(row["blocks"], int(ends[-1])).astype("<u4")
            for number, checksum in enumerate(row["checksums"]):
                if zlib.crc32(ids[number * BLOCK:(number + 1) * BLOCK].tobytes()) != checksum:
                    raise ValueError(f"block {number} of chunk {row['part']}-{row['chunk']} is damaged")
            begins = ends - row["sizes"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["ids"], to_arrow_type(id_field)), pa.array(begins + row["before"]), pa.array(np.array(row["sizes"], np.int64)),
                 pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int32)), pa.py_buffer(ids)])], schema.names)

    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n)
    earlier = F.sum("size").over(Window.orderBy("part", "chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("part", "chunk", size.alias("size")).select("part", "chunk", F.coalesce(earlier, F.lit(0)).alias("before"))
    # one small row for each chunk; chunks get their starts while they are still compressed
    return files.join(F.broadcast(starts), ["part", "chunk"]).mapInArrow(read, schema)
