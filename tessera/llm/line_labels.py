"""Quality rules: fixed text statistics, then lines labelled content or boilerplate.

A linear-chain conditional random field scores each line by its own measures
(symbols, repeats, capitals, ...) and by the label before it; Viterbi decoding
finds the best labels of a whole text, all texts of a slice in step.  A
document stays when enough of its words stand in content lines.

The field is fitted on a bounded sample of documents with a quality label: the
lines of a document take its label, and several documents are read as one
sequence, so that the model also sees where labels change.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.flat_text import (
    NON_BLANK, Texts, Words, filter_texts, gram_hashes, measure_texts, order_within, ranges, span_hashes,
)
from tessera.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = 9
#: Labelled documents that the model is fitted on; those with the smallest id hashes.
FIT_DOCUMENTS = 4000
FIT_ROUNDS = 150
SEQUENCE_DOCUMENTS = 8
#: Longer sequences are cut for fitting, as all are padded to the longest.
SEQUENCE_LINES = 1000
#: Share of a document's words that must stand in content lines.
CONTENT_SHARE = 0.5


def _before(flags: np.ndarray) -> np.ndarray:
    """How many are true before each place, and in all."""
    return np.r_[0, np.cumsum(flags)]


def _repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value of an ascending owner: is it an owner's second or later one, and is it met twice at all."""
    order = order_within(values, owner)
    same = np.r_[False, (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])]
    later, several = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order] = same
    several[order] = same | np.r_[same[1:], False][:len(same)]
    return later, several


class Lines:
    """The lines of some texts that hold a word, with their measures."""

    def __init__(self, texts: Texts, words: Words, hashes: np.ndarray):
        data, count = texts.data, len(texts)
        breaks = np.flatnonzero(data == 10)
        text_starts = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        starts = np.unique(np.r_[text_starts, breaks[breaks < len(data) - 1] + 1])
        ends = np.r_[starts[1:], len(data)][:len(starts)]
        ends = ends - (data[ends - 1] == 10)
        first = np.searchsorted(words.starts, starts)
        size = np.searchsorted(words.starts, ends) - first
        starts, ends, first, self.size = starts[size > 0], ends[size > 0], first[size > 0], size[size > 0]
        self.text = np.searchsorted(texts.bounds, starts, "right") - 1
        self.counts = np.bincount(self.text, minlength=count)
        self.later, _ = _repeated(span_hashes(data, starts, ends), self.text)
        chars = np.maximum(1, ends - starts)

        def share(flags: np.ndarray, low: np.ndarray, high: np.ndarray, of: np.ndarray) -> np.ndarray:
            upto = _before(flags)
            return (upto[high] - upto[low]) / of

        last = first + self.size
        same_as_last = np.r_[False, hashes[1:] == hashes[:-1]][:len(hashes)]
        marks = (data == 33) | (data == 63)
        self.measures = np.stack([
            np.ones(len(starts)),
            np.minimum(1, 8 * share(SYMBOLS[data], starts, ends, chars)),
            np.minimum(1, 8 * share(marks, starts, ends, chars)),
            share((data >= 65) & (data <= 90), starts, ends, chars),
            share(same_as_last, first, last, self.size),
            share(words.ends - words.starts == 1, first, last, self.size),
            np.minimum(1, np.log1p(self.size) / 6),
            self.later.astype(float),
            np.isin(data[ends - 1], list(b".!?")).astype(float),
        ], axis=1) if len(starts) else np.zeros((0, MEASURES))


class ChainModel:
    """A linear-chain field with the labels boilerplate (0) and content (1)."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def undecided(cls) -> ChainModel:
        """Calls every line content; used where there is nothing to learn from."""
        weights = np.zeros((MEASURES, 2))
        weights[0, 1] = 1
        return cls(weights, np.zeros((2, 2)))

    def decode(self, measures: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The best labels of all sequences, given one after the other with ``counts`` lines each."""
        scores = measures @ self.weights
        starts = np.cumsum(counts) - counts
        came_from = np.zeros((len(scores), 2), dtype=np.int8)
        best = np.zeros((len(counts), 2))
        order = np.argsort(-counts, kind="stable")
        alive = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), "left")
        for k, many in enumerate(alive):
            own = order[:many]
            rows = starts[own] + k
            ways = best[own][:, :, None] + (self.steps if k else 0)
            came_from[rows] = ways.argmax(axis=1)
            best[own] = ways.max(axis=1) + scores[rows]
        labels = np.zeros(len(scores), dtype=np.int8)
        at = best.argmax(axis=1)
        for k in range(len(alive) - 1, -1, -1):
            own = order[:alive[k]]
            rows = starts[own] + k
            # The last line of a sequence takes the best end; others what led to the next.
            labels[rows] = at[own]
            at[own] = came_from[rows, at[own]]
        return labels

    @classmethod
    def fit(cls, measures: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> ChainModel:
        """Ascend the log-likelihood of labelled sequences, by Adam steps on forward-backward gradients."""
        width = int(counts.max())
        lanes = np.repeat(np.arange(len(counts)), counts)
        places = ranges(np.zeros(len(counts), np.int64), counts)
        x = np.zeros((width, len(counts), MEASURES))
        y = np.zeros((width, len(counts)), dtype=int)
        real = np.zeros((width, len(counts)), dtype=bool)
        x[places, lanes], y[places, lanes], real[places, lanes] = measures, labels, True
        given = np.eye(2)[y] * real[..., None]
        moves = given[:-1].reshape(-1, 2).T @ given[1:].reshape(-1, 2)
        params = np.zeros((MEASURES + 2, 2))
        mean, spread = np.zeros_like(params), np.zeros_like(params)
        for turn in range(1, FIT_ROUNDS + 1):
            label_odds, move_odds = cls(params[:MEASURES], params[MEASURES:])._expected(x, real)
            slope = np.concatenate([np.einsum("tlm,tlk->mk", x, given - label_odds), moves - move_odds]) / len(measures)
            slope -= 1e-4 * params
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            params = params + 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-8)
        return cls(params[:MEASURES], params[MEASURES:])

    def _expected(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of each line and the expected numbers of label moves."""
        scores = x @ self.weights
        push = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(self.steps)
        ahead, back = np.ones_like(push), np.ones_like(push)
        ahead[0] = push[0] / push[0].sum(axis=1, keepdims=True)
        for k in range(1, len(x)):
            new = (ahead[k - 1] @ step) * push[k]
            ahead[k] = new / new.sum(axis=1, keepdims=True)
        for k in range(len(x) - 2, -1, -1):
            new = (push[k + 1] * back[k + 1]) @ step.T
            back[k] = np.where(real[k + 1][:, None], new / new.sum(axis=1, keepdims=True), 1)
        odds = ahead * back
        odds = odds / odds.sum(axis=2, keepdims=True) * real[..., None]
        both = ahead[:-1, :, :, None] * step * (push[1:] * back[1:])[:, :, None, :]
        both = both / both.sum(axis=(2, 3), keepdims=True) * real[1:, :, None, None]
        return odds, both.sum(axis=(0, 1))


def cut_sequences(sizes: np.ndarray, longest: int = SEQUENCE_LINES) -> np.ndarray:
    """The sizes after each sequence is cut into pieces of at most ``longest`` lines; no size may be 0."""
    pieces = -(-sizes // longest)
    out = np.full(pieces.sum(), longest)
    out[np.cumsum(pieces) - 1] = sizes - (pieces - 1) * longest
    return out


def fit_line_model(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> ChainModel:
    """Fit on at most ``documents`` labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    Without documents of both labels every line counts as content.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    fields = T.StructType([T.StructField("measures", T.ArrayType(T.DoubleType()))])

    def measure(texts: Texts) -> list:
        words = texts.words(NON_BLANK)
        lines = Lines(texts, words, words.hashes(lower=False))
        ends = np.r_[0, np.cumsum(lines.counts)] * MEASURES
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lines.measures.ravel()))]

    rows = (measure_texts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), ["doc_id", "quality"], "text", fields, measure)
            .where(F.size("measures") > 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).toPandas())
    if rows["quality"].nunique() < 2:
        return ChainModel.undecided()
    found = [np.asarray(m).reshape(-1, MEASURES) for m in rows["measures"]]
    sizes = np.array([len(m) for m in found])
    sequences = np.add.reduceat(sizes, np.arange(0, len(sizes), SEQUENCE_DOCUMENTS))
    return ChainModel.fit(np.concatenate(found), np.repeat(rows["quality"].to_numpy(), sizes), cut_sequences(sequences))


def judge_texts(texts: Texts, model: ChainModel) -> dict[str, np.ndarray]:
    """Statistics, rule result, content share and verdict of each text."""
    words = texts.words(NON_BLANK)
    hashes, n_words = words.hashes(lower=False), words.counts()
    lines = Lines(texts, words, hashes)
    chars = _before((texts.data & 0xC0) != 0x80)
    symbols = _before(SYMBOLS[texts.data])

    def per_text(of_words: np.ndarray) -> np.ndarray:
        return np.diff(_before(of_words)[words.bounds])

    windows = np.maximum(n_words - 2, 0)
    places = ranges(words.bounds[:-1], windows)
    grams = gram_hashes(hashes, 3)[places] if len(hashes) > 2 else hashes[:0]
    _, several = _repeated(grams, np.repeat(np.arange(len(texts)), windows))
    repeat = np.zeros(len(words), dtype=bool)
    for k in range(3):
        repeat[places[several] + k] = True
    out = {"n_words": n_words, "word_chars": per_text(chars[words.ends] - chars[words.starts]),
           "n_symbols": np.diff(symbols[texts.bounds]),
           "n_dup_lines": np.bincount(lines.text[lines.later], minlength=len(texts)),
           "n_repeat_words": per_text(repeat)}
    out["base_failed"] = (n_words < 50) | (100 * out["n_repeat_words"] > 50 * n_words)
    content = model.decode(lines.measures, lines.counts) == 1
    words_in_content = np.bincount(lines.text[content], weights=lines.size[content], minlength=len(texts))
    out["content_share"] = words_in_content / np.maximum(1, n_words)
    out["kept"] = ~out["base_failed"] & (out["content_share"] >= CONTENT_SHARE)
    return out


def text_quality(docs: DataFrame, model: ChainModel, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` and what ``judge_texts`` finds in each whole text.

    Texts of fewer than 50 words fail (null and empty ones too), and so do
    texts of which more than half stands in three-word runs met twice.
    """
    fields = T.StructType([T.StructField(name, T.LongType()) for name in
                           ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                          + [T.StructField("base_failed", T.BooleanType()), T.StructField("content_share", T.DoubleType()),
                             T.StructField("kept", T.BooleanType())])
    return measure_texts(docs, keep, "text", fields, lambda texts: list(judge_texts(texts, model).values()))


def drop_low_quality(docs: DataFrame, model: ChainModel) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that ``judge_texts`` keeps."""
    return filter_texts(docs, "text", lambda texts: judge_texts(texts, model)["kept"])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_line_model(docs, read_table(spark, tables_dir, "labels"))
    return text_quality(docs, model, ["doc_id"])
