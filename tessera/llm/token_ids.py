"""Byte-pair encoding and decoding of whole texts with a given vocabulary file.

Words of many texts are encoded together: all their symbols lie in one flat
array, and each round looks up every neighbouring pair by binary search in the
sorted merge table, picks the lowest rank of each word and merges it.  A word
is encoded once per task, however often it occurs.

The vocabulary file is the JSON form of a ``tokenizers`` BPE model with word
ends (lower-cased text, white space dropped).  A null or empty text has no
tokens and decodes to the empty text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.flat_text import ranges
from tessera.session import share
from tessera.sources.tables import read_table

NO_PAIR = np.iinfo(np.int32).max
CACHED_CHUNKS = 1 << 19      # distinct chunks whose tokens a task keeps
SLICE_ROWS_BYTES = 4 << 20   # text encoded together


def printable_bytes() -> list[str]:
    """The visible character that stands for each byte in the vocabulary's strings."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    stand_in = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(stand_in)) for b in range(256)]


class Vocabulary:
    """Merge table, token strings and splitting rules of one vocabulary file."""

    def __init__(self, model: dict):
        ids = model["model"]["vocab"]
        end = model["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        self.specials = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.size = max([*ids.values(), *self.specials.values()]) + 1
        self.strings = [""] * self.size
        for token, number in [*ids.items(), *self.specials.items()]:
            self.strings[number] = token
        chars = printable_bytes()
        self.inner = np.array([ids[c] for c in chars], dtype=np.int64)
        self.final = np.array([ids[c + end] for c in chars], dtype=np.int64)
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], dtype=np.int64)
        made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        # The lowest rank at which each token takes part in a merge.  A merge whose product is
        # first used later can be applied to all its places in a word at once.
        first_use = np.full(self.size, NO_PAIR, dtype=np.int64)
        ranks = np.arange(len(merges))
        np.minimum.at(first_use, pairs // self.size, ranks)
        np.minimum.at(first_use, pairs % self.size, ranks)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], ranks[order]
        self.made, self.together = made, first_use[made] > ranks
        pattern = next(p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if "pattern" in p)
        self.pattern = pattern.replace(r"\s", r"\p{White_Space}")

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))


def encode_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in one array, and the number of tokens of each word."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    symbols = vocabulary.inner[data]
    last = np.cumsum(lengths) - 1
    symbols[last] = vocabulary.final[data[last]]
    word = np.repeat(np.arange(len(words)), lengths)
    done_words, done_symbols = [], []
    while len(symbols):
        ranks = _pair_ranks(symbols, word, vocabulary)
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        lowest = np.minimum.reduceat(ranks, starts)
        sizes = np.diff(np.r_[starts, len(word)])
        active = np.repeat(lowest < NO_PAIR, sizes)
        done_words.append(word[~active])
        done_symbols.append(symbols[~active])
        merge = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & active)
        merge = _separate(merge, ranks[merge], word[merge], vocabulary)
        symbols[merge] = vocabulary.made[ranks[merge]]
        active[merge + 1] = False
        symbols, word = symbols[active], word[active]
    word, symbols = np.concatenate(done_words or [word]), np.concatenate(done_symbols or [symbols])
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def _pair_ranks(symbols: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Rank of the merge of each symbol with the next one of its word."""
    ranks = np.full(len(symbols), NO_PAIR, dtype=np.int64)
    pairs = symbols[:-1] * vocabulary.size + symbols[1:]
    at = np.minimum(np.searchsorted(vocabulary.pairs, pairs), len(vocabulary.pairs) - 1)
    known = (vocabulary.pairs[at] == pairs) & (word[1:] == word[:-1])
    ranks[:-1][known] = vocabulary.ranks[at[known]]
    return ranks


def _separate(places: np.ndarray, ranks: np.ndarray, word: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The places to merge in this round: leftmost first, none overlapping.

    Where a merge's product could itself merge at a lower rank, only the
    word's first place is taken, as that merge would have to come first.
    """
    if not len(places):
        return places
    new_run = np.r_[True, places[1:] != places[:-1] + 1]
    run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(places)), 0))
    every_other = (np.arange(len(places)) - run_start) % 2 == 0
    first = np.r_[True, word[1:] != word[:-1]]
    return places[np.where(vocabulary.together[ranks], every_other, first)]


class _Numbers(dict):
    """Gives every new key the next number and lists it in ``new``."""

    def __init__(self, keys: list):
        super().__init__(zip(keys, range(len(keys))))
        self.new = []

    def __missing__(self, key):
        self.new.append(key)
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the tokens of the blank-separated chunks it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary.pattern).findall
        self.blanks = regex.compile(r"\p{White_Space}+").split
        specials = "|".join(map(regex.escape, sorted(vocabulary.specials, key=len, reverse=True)))
        self.special = regex.compile(f"({specials})") if specials else None
        self._clear()

    def _clear(self) -> None:
        specials = list(self.vocabulary.specials.items())
        self.numbers = _Numbers([("special", name) for name, _ in specials])
        self.ids = np.array([number for _, number in specials], dtype=np.int64)
        self.counts = np.ones(len(specials), dtype=np.int64)

    def _chunks(self, text: str) -> list:
        if self.special and "<" in text:
            parts = self.special.split(text)
            if len(parts) > 1:
                return [w for k, part in enumerate(parts)
                        for w in ([("special", part)] if k % 2 else self._plain_chunks(part))]
        return self._plain_chunks(text)

    def _plain_chunks(self, text: str) -> list[str]:
        # A capital sigma lower-cases the same way at the end of a word as elsewhere.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # blanks for str.split alone
            return [chunk for chunk in self.blanks(text) if chunk]
        return text.split()

    def _learn(self, chunks: list[str]) -> None:
        words = [[chunk] if chunk.isalpha() else self.split(chunk) for chunk in chunks]
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        distinct = _Numbers([])
        flat = np.fromiter(map(distinct.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=int(sizes.sum()))
        ids, counts = encode_words([w.encode("utf-8", "replace") for w in distinct], self.vocabulary)
        self.ids = np.concatenate([self.ids, ids[ranges((np.cumsum(counts) - counts)[flat], counts[flat])]])
        self.counts = np.concatenate([self.counts, np.add.reduceat(counts[flat], np.cumsum(sizes) - sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of tokens of each text."""
        if len(self.numbers) > CACHED_CHUNKS:
            self._clear()
        chunks = list(map(self._chunks, texts))
        sizes = np.fromiter(map(len, chunks), dtype=np.int64, count=len(chunks))
        flat = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(chunks)),
                           dtype=np.int64, count=int(sizes.sum()))
        if self.numbers.new:
            self._learn(self.numbers.new)
            self.numbers.new = []
        starts = np.cumsum(self.counts) - self.counts
        per_chunk = self.counts[flat]
        upto = np.r_[0, np.cumsum(per_chunk)][np.r_[0, np.cumsum(sizes)]]
        return self.ids[ranges(starts[flat], per_chunk)], np.diff(upto)


def _text_groups(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold a bounded amount of text, or one long text."""
    low, size = 0, 0
    for row, value in enumerate(column):
        length = len(value.as_buffer()) if value.is_valid else 0
        if size and size + length > SLICE_ROWS_BYTES:
            yield low, row
            low, size = row, 0
        size += length
    if low < len(column):
        yield low, len(column)


def encode_texts(docs: DataFrame, vocabulary_file: str, keep: list[str], text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """Columns ``keep`` of ``docs`` and the token ids of each whole text as ``array<int>``.

    The file is read where the plan is built and sent to the tasks once.
    """
    shared = share(docs.sparkSession, Vocabulary.read(vocabulary_file))
    schema = T.StructType([*docs.select(*keep).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared())
        for batch in batches:
            texts = batch.columns[-1].cast(pa.large_binary()).fill_null(b"")
            for low, high in _text_groups(texts):
                part = [t.decode("utf-8", "replace") for t in texts.slice(low, high - low).to_pylist()]
                found, counts = encoder.encode(part)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()),
                                                 pa.array(found, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [c.slice(low, high - low) for c in batch.columns[:-1]] + [lists], names=schema.names)

    return docs.select(*keep, docs[text].cast("string").alias("_text")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, vocabulary_file: str, keep: list[str], ids: str = "token_ids",
               text: str = "decoded") -> DataFrame:
    """Columns ``keep`` of ``encoded`` and the tokens' strings joined by single spaces.

    Special tokens are written out.  A null or empty list gives the empty text;
    an id outside the vocabulary is an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary_file).strings)
    schema = T.StructType([*encoded.select(*keep).schema.fields, T.StructField(text, T.StringType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array(shared.value, pa.string())
        for batch in batches:
            lists = batch.columns[-1]
            counts = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
            rows_at_once = max(1, (1 << 20) * len(lists) // max(1, int(counts.sum())))
            for low in range(0, len(lists), rows_at_once):
                part = lists.slice(low, rows_at_once)
                offsets = part.offsets
                tokens = strings.take(part.values.slice(offsets[0].as_py(), offsets[-1].as_py() - offsets[0].as_py()))
                moved = pa.array(offsets.to_numpy() - offsets[0].as_py(), pa.int32())
                joined = pa.compute.binary_join(pa.ListArray.from_arrays(moved, tokens), " ").fill_null("")
                yield pa.RecordBatch.from_arrays(
                    [c.slice(low, rows_at_once) for c in batch.columns[:-1]] + [joined], names=schema.names)

    return encoded.select(*keep, F.coalesce(encoded[ids], F.array().cast("array<int>")).alias("_ids")).mapInArrow(run, schema)


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = encode_texts(docs, vocabulary_path(), ["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), "token_ids")
    decoded = decode_ids(encoded, vocabulary_path(), ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
