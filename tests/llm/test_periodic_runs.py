import hashlib
import random
import re

import numpy as np
import pytest

from tessera.llm.periodic_runs import find_runs, run_digests, text_runs


def plain_runs(words):
    """All runs by trying every period at every place."""
    best = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                best.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in best.items())


def plain_collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def random_words(rng):
    words = []
    while len(words) < rng.choice([0, 3, 20, 60, 200]):
        group = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 9]))]
        words += (group * rng.choice([1, 2, 4, 7]))[rng.randrange(2):]
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(5)
    texts = [random_words(rng) for _ in range(400)] + [["a"] * 500, ["a", "b"] * 300, []]
    codes = np.array([ord(w) for t in texts for w in t], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    first = np.cumsum([0] + [len(t) for t in texts])
    found = [[] for _ in texts]
    for start, length, period in zip(*map(np.ndarray.tolist, find_runs(codes, owner))):
        found[owner[start]].append((start - first[owner[start]], length, period))
    assert found == [plain_runs(t) for t in texts]


def test_texts_with_odd_rows(spark):
    rng = random.Random(6)
    texts = [None, "", " \t\n", "one", "x " * 7, "a b " * 6, "Ж é\tЖ\né " * 5 + "end", "a b c a b c a b c a b",
             "long " + "u v w " * 20000 + "tail", "long " + "u v w " * 20000 + "tail"]
    texts += [" ".join(random_words(rng)) for _ in range(60)]
    rows = [(i if i else None, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in text_runs(docs.select("doc_id", "text"), ["doc_id"]).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(got) == len(digests) == len(texts)
    for number, text, _ in rows:
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        runs = plain_runs(words) if len(words) < 1000 else [(1, 60000, 3)]
        row, digest = got[number], digests[number]
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == plain_collapse(words, runs)
        assert digest.n_runs == len(runs)
        assert digest.collapsed_sha256 == hashlib.sha256(row.collapsed.encode()).hexdigest()
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert digest.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None,) * 3
        assert (digest.start, digest.length, digest.period) == best
        assert digest.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert run_digests(empty).count() == 0


@pytest.mark.parametrize("size", [1, 5, 6])
def test_shortest_run(size):
    assert len(find_runs(np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64))[0]) == (size == 6)
