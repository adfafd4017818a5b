"""Encoding and decoding of whole texts with a sentencepiece model of the merge (BPE) type.

Each stretch of text starts as single characters.  An agenda holds all
neighbouring symbols that together form a piece of the vocabulary, ordered by
the piece's score, then from left to right; the best pair is merged and its new
neighbours enter the agenda, until it is empty.  No piece goes on from a word
into the next blank, so the stretches between blanks are encoded on their own,
each distinct one once as long as the task remembers it.  Characters outside the
vocabulary become byte pieces.

A null or empty text has the end id alone and decodes to the empty text.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

SPACE = "▁"                  # stands for a blank in the pieces
CACHED_CHARACTERS = 1 << 23       # stretches whose ids a task remembers
TEXTS_BYTES = 4 << 20             # text encoded together


def read_model(path: str) -> dict:
    """The pieces of a model file as plain lists, safe to send to executors without this package.

    Only merge models that map unknown characters to bytes and leave the text
    as it is are supported; anything else is an error.
    """
    from sentencepiece import sentencepiece_model_pb2 as messages

    model = messages.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    kinds = messages.ModelProto.SentencePiece
    normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
    rules = model.normalizer_spec
    if (model.trainer_spec.model_type != messages.TrainerSpec.BPE or not model.trainer_spec.byte_fallback
            or model.trainer_spec.treat_whitespace_as_suffix
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces)
            or rules.precompiled_charsmap or rules.remove_extra_whitespaces
            or not rules.add_dummy_prefix or not rules.escape_whitespaces):
        raise ValueError(f"{path}: not a plain merge model with byte pieces")
    if any(SPACE in p.piece.lstrip(SPACE) for _, p in normal):
        raise ValueError(f"{path}: some pieces go on over blanks")
    # Pieces by falling score; their places are what the agenda orders.
    normal.sort(key=lambda x: -x[1].score)
    surfaces = [b""] * len(model.pieces)
    bytes_ = {}
    for i, piece in enumerate(model.pieces):
        if piece.type == kinds.NORMAL:
            surfaces[i] = piece.piece.replace(SPACE, " ").encode()
        elif piece.type == kinds.BYTE:
            bytes_[int(piece.piece[1:-1], 16)] = i
            surfaces[i] = bytes([int(piece.piece[1:-1], 16)])
        elif piece.type == kinds.UNKNOWN:
            surfaces[i] = model.trainer_spec.unk_surface.encode()
    return {"pieces": [p.piece for _, p in normal], "scores": [p.score for _, p in normal],
            "ids": [i for i, _ in normal], "bytes": [bytes_[b] for b in range(256)],
            "end": next(i for i, p in enumerate(model.pieces) if p.piece == model.trainer_spec.eos_piece),
            "surfaces": surfaces}


def stretch_pattern(pieces: list[str]) -> str:
    """Regular expression for the stretches of a text that no piece goes beyond.

    Characters that meet in a piece belong to one group, such as the letters;
    a stretch holds some blanks and then characters of one group.
    """
    group = {}
    for piece in pieces:
        characters = piece.lstrip(SPACE)
        for c in characters:
            group.setdefault(c, {c})
        for one, other in zip(characters, characters[1:]):
            if group[one] is not group[other]:
                small, large = sorted((group[one], group[other]), key=len)
                large |= small
                group.update(dict.fromkeys(small, large))
    groups = {id(g): g for g in group.values()}.values()
    doubled = {p.lstrip(SPACE)[0] for p in pieces if len(p.lstrip(SPACE)) > 1}
    classes = [f"[{''.join(map(re.escape, sorted(g)))}]+" for g in groups if g & doubled]
    return f"(?s:{SPACE}*(?:{'|'.join([*classes, f'[^{SPACE}]'])})|{SPACE}+)"


class PieceEncoder(dict):
    """Maps stretches of text to their ids (as bytes of 32-bit numbers), working out those not met before."""

    def __init__(self, model: dict):
        super().__init__()
        self.ids = dict(zip(model["pieces"], model["ids"]))
        # Pieces of equal score have equal rank, so the leftmost pair goes first.
        scores = np.array(model["scores"])
        ranks = np.cumsum(np.r_[0, scores[1:] != scores[:-1]]).tolist()
        self.ranks = {p: r for p, r in zip(model["pieces"], ranks) if len(p) > 1}
        self.byte_ids = model["bytes"]
        self.end = np.array([model["end"]], dtype=np.int32).tobytes()
        self.characters = 0
        self.stretches = re.compile(stretch_pattern(list(self.ranks))).findall

    def __missing__(self, stretch: str) -> bytes:
        ids = []
        for symbol in self.merge(stretch):
            known = self.ids.get(symbol)
            if known is None:
                ids.extend(self.byte_ids[b] for b in symbol.encode("utf-8"))
            else:
                ids.append(known)
        found = self[stretch] = np.array(ids, dtype=np.int32).tobytes()
        self.characters += len(stretch)
        return found

    def merge(self, stretch: str) -> list[str]:
        """The pieces of ``stretch``, from the agenda of its neighbouring symbols."""
        symbols, rank, size = list(stretch), self.ranks.get, len(stretch)
        # The rank of each symbol with the next one; agenda entries that differ from it are out of date.
        orders = [*map(rank, map(add, symbols, symbols[1:])), None]
        agenda = [order * size + i for i, order in enumerate(orders) if order is not None]
        heapify(agenda)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        while agenda:
            order, left = divmod(heappop(agenda), size)
            if orders[left] != order:
                continue
            right = after[left]
            symbols[left] = joined = symbols[left] + symbols[right]
            symbols[right] = orders[right] = orders[left] = None
            follower, leader = after[right], before[left]
            after[left] = follower
            if follower < size:
                before[follower] = left
                orders[left] = order = rank(joined + symbols[follower])
                if order is not None:
                    heappush(agenda, order * size + left)
            if leader >= 0:
                orders[leader] = order = rank(symbols[leader] + joined)
                if order is not None:
                    heappush(agenda, order * size + leader)
        return [s for s in symbols if s]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` and the end id, as bytes of 32-bit numbers."""
        if self.characters > CACHED_CHARACTERS:
            self.clear()
            self.characters = 0
        if not text:
            return self.end
        stretches = self.stretches(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.__getitem__, stretches)) + self.end


def _each_byte_replaced(error: UnicodeError) -> tuple[str, int]:
    """One replacement character for every byte that is not UTF-8."""
    return "�" * (error.end - error.start), error.end


def _some_texts(column: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """First row and texts of parts of ``column`` with a bounded size, or one long text."""
    low, size, part = 0, 0, []
    for row, value in enumerate(column):
        text = value.as_py() or b""
        if part and size + len(text) > TEXTS_BYTES:
            yield low, part
            low, size, part = row, 0, []
        part.append(text)
        size += len(text)
    if part:
        yield low, part


def encode_pieces(docs: DataFrame, model_file: str, keep: list[str], text: str = "text",
                  ids: str = "piece_ids") -> DataFrame:
    """Columns ``keep`` of ``docs`` and the piece ids of each whole text, with the end id, as ``array<int>``."""
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model_file))
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("each-byte-replaced", _each_byte_replaced)
        encoder = PieceEncoder(shared.value)
        for batch in batches:
            for low, texts in _some_texts(batch.columns[-1].cast(pa.large_binary())):
                found = [encoder.encode(t.decode("utf-8", "each-byte-replaced")) for t in texts]
                ends = np.cumsum([0, *map(len, found)]) // 4
                lists = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(low, len(texts)) for c in batch.columns[:-1]] + [lists], names=schema.names)

    return docs.select(*keep, docs[text].cast("string").alias("_text")).mapInArrow(run, schema)


def _join_surfaces(ids: np.ndarray, bounds: np.ndarray, surfaces: pa.Array, blank: np.ndarray) -> pa.Array:
    """The texts of the ids between ``bounds``; ``blank`` marks pieces that start with a blank."""
    taken = surfaces.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[:len(ids) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    # The blank that encoding puts before a text goes again: the first byte of its first visible piece.
    shown = offsets[1:] > offsets[:-1]
    visible = np.flatnonzero(shown)
    first = np.searchsorted(visible, bounds)
    first = visible[first[:-1][first[1:] > first[:-1]]]
    first = offsets[first[blank[ids[first]]]]
    kept = np.ones(len(data), dtype=bool)
    kept[first] = False
    # Bytes on both sides of a control id never make up one character.
    cuts = np.union1d(bounds, np.flatnonzero(~shown) + 1)
    ends = offsets[cuts]
    ends = ends - np.searchsorted(first, ends)
    parts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[kept])])
    try:
        parts = parts.cast(pa.string())
    except pa.ArrowInvalid:
        parts = pa.array([t.decode("utf-8", "each-byte-replaced") for t in parts.to_pylist()], pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.searchsorted(cuts, bounds), pa.int32()), parts), "")


def decode_pieces(encoded: DataFrame, model_file: str, keep: list[str], ids: str = "piece_ids",
                  text: str = "decoded") -> DataFrame:
    """Columns ``keep`` of ``encoded`` and the text that its ids stand for.

    Control ids such as the end id are left out, bytes that are not UTF-8 give
    a replacement character each, and a null or empty list gives the empty
    text.  An id outside the vocabulary is an error.
    """
    model = read_model(model_file)
    leading = [False] * len(model["surfaces"])
    for piece, number in zip(model["pieces"], model["ids"]):
        leading[number] = piece.startswith(SPACE)
    shared = encoded.sparkSession.sparkContext.broadcast((model["surfaces"], leading))
    schema = T.StructType([*encoded.select(*keep).schema.fields, T.StructField(text, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codecs.register_error("each-byte-replaced", _each_byte_replaced)
        surfaces, blank = pa.array(shared.value[0], pa.large_binary()), np.array(shared.value[1])
        for batch in batches:
            lists = batch.columns[-1]
            bounds = lists.offsets.to_numpy().astype(np.int64)
            flat = lists.values.to_numpy()
            low = 0
            while low < len(lists):
                # About a million ids at a time, or one long text.
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + (1 << 20), "right")) - 1)
                part = bounds[low:high + 1]
                texts = _join_surfaces(flat[part[0]:part[-1]], part - part[0], surfaces, blank)
                yield pa.RecordBatch.from_arrays(
                    [c.slice(low, high - low) for c in batch.columns[:-1]] + [texts], names=schema.names)
                low = high

    return encoded.select(*keep, F.coalesce(encoded[ids], F.array().cast("array<int>")).alias("_ids")).mapInArrow(run, schema)


def library_differences(docs: DataFrame, model_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` of the rows whose ids or decoded text differ from those of the sentencepiece library.

    The library runs on the same Arrow batches; use it to check a new model or
    corpus.  No rows means that both agree everywhere.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    plain = docs.select(*keep, F.coalesce(docs[text].cast("string"), F.lit("")).alias("_whole"))
    encoded = encode_pieces(plain, model_file, [*keep, "_whole"], "_whole", "_encoded")
    decoded = decode_pieces(encoded, model_file, [*keep, "_whole", "_encoded"], "_encoded", "_decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            texts, ids, back = (c.to_pylist() for c in batch.columns[-3:])
            expected = library.encode(texts, add_eos=True, num_threads=1)
            differs = [i != e or b != library.decode(e) for i, b, e in zip(ids, back, expected)]
            yield batch.select(keep).filter(pa.array(differs, pa.bool_()))

    return decoded.mapInArrow(run, docs.select(*keep).schema)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document, with digests of the ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = encode_pieces(docs, model_path(), ["doc_id"]).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("piece_ids", " "), 256).alias("ids_sha256"), "piece_ids")
    decoded = decode_pieces(encoded, model_path(), ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
