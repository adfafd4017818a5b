import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tessera.llm.flat_text import slices
from tessera.llm.phrases import (
    WORD, Phrases, _read_phrases, best_by_language, collocations, phrase_counts, top_collocations,
)


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def plain_counts(rows, longest=4):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", fold(text)):
            found = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    return counts, words


def plain_collocations(rows, least=30, kept=2000):
    counts, words = plain_counts(rows)
    result = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        dropped = set()
        for longer, n in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    if 100 * n >= 80 * candidates[longer[i:i + size]]:
                        dropped.add(longer[i:i + size])
        scored = []
        for phrase, a in candidates.items():
            if phrase not in dropped:
                score, _, left, right = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k,
                                             found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:kept], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


def test_counts_of_odd_rows(spark):
    rng = random.Random(8)
    words = ["a", "B", "b", "é", "É", "of", "the", "中文", "x-y"]
    rows = [(None, "en"), ("", "en"), (" \t.\n", None), ("one", None), ("of the " * 30000, "en")]
    rows += [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!"])
                      for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, n, "x") for i, (t, n) in enumerate(rows)],
                                 "doc_id long, text string, lang string, phrase string").repartition(4)
    found = phrase_counts(docs, least=5)
    got = {(r.lang, r.phrase): r.n for r in found.collect()}
    counts, totals = plain_counts(rows)
    expected = {(lang, " ".join(p)): n for lang, all_ in counts.items() for p, n in all_.items() if n >= 5}
    assert got == expected | {(lang, ""): n for lang, n in totals.items() if n >= 5}
    best = best_by_language(collocations(found, least=5), kept=7)
    assert sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, totals[r.lang], r.score) for r in best.collect()) \
        == plain_collocations(rows, least=5, kept=7)


def test_documents_equal_plain_counts(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = spark.read.parquet(os.path.join(tables, "documents.parquet")).select("text", "lang").collect()
    got = top_collocations(spark, tables).drop("seen_in").collect()
    assert sorted(map(tuple, got)) == plain_collocations(map(tuple, rows))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert best_by_language(collocations(phrase_counts(docs))).count() == 0


def test_large_counts_stay_exact(spark):
    # Made-up counts whose products pass 64 bits.
    a = 4_000_000_000_000_000_000
    rows = [("en", "x", 1, a + 1), ("en", "y", 1, a), ("en", "x y", 2, a)]
    counts = spark.createDataFrame([(*r, 0) for r in rows], "lang string, phrase string, size int, n long, seen_in long")
    row = collocations(counts).collect()[0]
    assert row.score == 2_000_000 * a // (2 * a + 1)


def test_colliding_fingerprints_are_told_apart():
    class Colliding(Phrases):
        def prints(self, size):
            return super().prints(size) % np.uint64(3)

    texts = ["a b a b c. b a", "c c a b"]
    (_, _, cut), = slices(pa.array(texts))
    phrases = Colliding(cut.words(WORD), np.zeros(2, np.uint64))
    rows = pa.record_batch([pa.array(["en", "en"]), pa.array([1, 2])], names=["lang", "place"])
    everything = {2: lambda prints: np.ones(len(prints), dtype=bool)}
    found = Counter()
    for row in _read_phrases(phrases, rows, 2, everything, ["lang", "phrase", "size", "n", "seen_in"]).to_pylist():
        found[row["phrase"]] += row["n"]
    assert found == {"a b": 3, "b a": 2, "b c": 1, "c c": 1, "c a": 1}
