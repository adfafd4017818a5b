"""Whole texts of an Arrow batch as one flat byte array, cut into words with numpy.

Word classes here are sets of bytes: every byte of a multi-byte UTF-8
character is 0x80 or above, so classes given by ASCII exceptions can be tested
byte by byte without decoding.  Work is done in slices of bounded size, so
memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 2 << 20   # texts handled together
BLOCK_BYTES = 1 << 19   # bytes hashed at a time
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_class(outside: str) -> np.ndarray:
    """Lookup table of the bytes that belong to words; ``outside`` lists the ASCII ones that do not."""
    table = np.ones(256, dtype=bool)
    table[list(outside.encode("ascii"))] = False
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: Everything but the space and U+0009 to U+000D.
NON_BLANK = byte_class(" \t\n\v\f\r")
#: Digits, letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(c for c in map(chr, range(128)) if not c.isalnum()))
#: Every byte with A-Z folded to a-z.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] = FOLDED[97:123]


class Texts:
    """Some texts as one byte array; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, word_bytes: np.ndarray) -> Words:
        """The maximal runs of ``word_bytes``, never crossing from one text to the next.

        With several non-zero kinds of bytes in the table, a run has one kind.
        """
        if not len(self.data):
            none = np.zeros(0, dtype=np.int64)
            return Words(self, none, none, np.zeros(len(self) + 1, dtype=np.int64))
        kinds = word_bytes[self.data]
        inside = kinds != 0
        change = kinds[1:] != kinds[:-1]
        first, last = inside.copy(), inside.copy()
        first[1:] &= change
        last[:-1] &= change
        cuts = self.bounds[self.bounds < len(self.data)]
        first[cuts] = inside[cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = inside[cuts]
        starts = np.flatnonzero(first)
        return Words(self, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, self.bounds))


class Words:
    """Words of some texts; those of text ``i`` have the numbers ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray):
        self.texts, self.starts, self.ends, self.bounds = texts, starts, ends, bounds

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_numbers(self) -> np.ndarray:
        """For every word the number of its text."""
        return np.repeat(np.arange(len(self.texts)), self.counts())

    def strings(self, lower: bool = False) -> pa.Array:
        """The words themselves; ``lower`` folds A-Z to a-z."""
        data = self.texts.data[ranges(self.starts, self.ends - self.starts)]
        if lower:
            data = FOLDED[data]
        offsets = np.zeros(len(self) + 1, dtype=np.int64)
        np.cumsum(self.ends - self.starts, out=offsets[1:])
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(self), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def codes(self, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, equal exactly for equal words, and the distinct words by number."""
        coded = self.strings(lower).dictionary_encode()
        return coded.indices.to_numpy().astype(np.int64), coded.dictionary

    def hashes(self, lower: bool = True) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process; ``lower`` folds A-Z to a-z."""
        return span_hashes(self.texts.data, self.starts, self.ends, lower)


def _byte_codes(lower: bool) -> np.ndarray:
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _MULTIPLIER)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash ``data[starts[i]:ends[i]]`` for ascending, disjoint spans.

    Sums of byte codes times powers of an odd number; dividing by the power at
    the start makes equal spans equal wherever they stand.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    codes = _byte_codes(lower)
    base = int(_MULTIPLIER) | 1
    inverse = pow(base, -1, 1 << 64)
    done = 0
    size = min(BLOCK_BYTES, max(1, len(data)))
    powers, inverses = _powers(base, size), _powers(inverse, size)
    while done < len(starts):
        low = int(starts[done])
        upto = int(np.searchsorted(ends, low + BLOCK_BYTES, "right"))
        if upto <= done:
            # One span beyond the block size: hash it in pieces, then join the pieces.
            out[done] = _long_hash(data[low:int(ends[done])], codes, base, powers)
            done += 1
            continue
        block = data[low:int(ends[upto - 1])]
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(codes[block] * powers[:len(block)], out=sums[1:])
        at, to = starts[done:upto] - low, ends[done:upto] - low
        out[done:upto] = (sums[to] - sums[at]) * inverses[np.minimum(at, len(inverses) - 1)]
        done = upto
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _long_hash(data: np.ndarray, codes: np.ndarray, base: int, powers: np.ndarray) -> np.uint64:
    total, factor = 0, 1
    step = pow(base, len(powers), 1 << 64)
    for low in range(0, len(data), len(powers)):
        piece = data[low:low + len(powers)]
        total += int(np.sum(codes[piece] * powers[:len(piece)], dtype=np.uint64)) * factor
        factor = factor * step % (1 << 64)
    return np.uint64(total % (1 << 64))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive entries (ignoring text borders)."""
    total = np.zeros(max(0, len(hashes) - size + 1), dtype=np.uint64)
    for k in range(size):
        total = mix(total * _MULTIPLIER + hashes[k:len(hashes) - size + 1 + k])
    return total


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` with ``counts[i]`` numbers for each ``i``, joined."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def order_within(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Indices that sort by ``owner``, then by ``values``; owners are numbered from 0."""
    order = np.argsort(values)
    narrow = np.uint16 if not len(owner) or owner.max() < 1 << 16 else np.int64
    return order[np.argsort(owner[order].astype(narrow), kind="stable")]


def slices(column: pa.Array) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into row ranges of about ``SLICE_BYTES``; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, Texts(flat[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


def measure_texts(df: DataFrame, keep: list[str], text: str, fields: T.StructType,
                  measure: Callable[[Texts], list]) -> DataFrame:
    """Columns ``keep`` of ``df`` and, per row, what ``measure`` finds in its text.

    ``measure`` gets some texts at a time and returns one array per field.
    """
    kept = df.select(*keep)
    schema = T.StructType(kept.schema.fields + fields.fields)
    types = list(to_arrow_schema(fields).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.columns[:-1]
            for low, high, texts in slices(batch.columns[-1]):
                found = [x if isinstance(x, pa.Array) else pa.array(x, type=t)
                         for x, t in zip(measure(texts), types)]
                yield pa.RecordBatch.from_arrays([c.slice(low, high - low) for c in own] + found,
                                                 names=schema.names)

    return df.select(*keep, df[text].cast("string").alias("_text")).mapInArrow(run, schema)


def rows_of_texts(df: DataFrame, text: str, fields: T.StructType, find: Callable[[Texts], list]) -> DataFrame:
    """Any number of rows from the texts of ``df``.

    ``find`` gets some texts at a time and returns one array per field, all of
    the same length.
    """
    types = list(to_arrow_schema(fields).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in slices(batch.column(0)):
                found = [x if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(find(texts), types)]
                yield pa.RecordBatch.from_arrays(found, names=fields.names)

    return df.select(df[text].cast("string").alias("_text")).mapInArrow(run, fields)


def filter_texts(docs: DataFrame, text: str, wanted: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The rows of ``docs``, unchanged, for whose texts ``wanted`` gives true."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch.column(place).cast(pa.large_string())):
                yield batch.slice(low, high - low).filter(pa.array(wanted(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def lists(values: np.ndarray, owner: np.ndarray, count: int, kind: pa.DataType) -> pa.Array:
    """One list per owner 0 to ``count - 1``; ``owner`` is ascending."""
    ends = np.searchsorted(owner, np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
