"""Training-data operators against brute force, round trips and held-out accuracy.

All texts, pages and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    components, decontaminate, flat_text, licenses, line_labels, linking, near_copies, quality_score, secrets,
    token_ids, url_rules, web_archive,
)
from tessera.operators.materialize import Steps
from tessera.session import checkpoint_root

WORDS = "amber basalt cedar dune ember fjord grove heron islet juniper kelp lagoon moss nectar opal pine".split()


def made_up(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, null and repeated ids, copies, near copies, clashing extra columns."""
    base = made_up(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    rows = [(1, base, "a"), (2, base, "b"), (3, near, None), (3, near, None), (4, None, "c"), (5, "", "c"), (None, made_up(2, 80), "d"),
            (7, " \n\t ", "d"), (8, made_up(3, 120) + "\n" + made_up(4, 9), "e"), (9, made_up(5, 60) + "\n" + made_up(4, 9), "f"), (10, "one", "g")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def test_words_and_hashes_do_not_depend_on_position():
    import pyarrow as pa

    long_word = "x" * (flat_text.BLOCK_BYTES + 7)
    texts = ["ab Cd", "", None, "cd", f"{long_word} ab", long_word]
    found = []
    for _, _, part in flat_text.slices(pa.array(texts)):
        words = part.words(flat_text.NON_BLANK)
        found += [h.tolist() for h in np.split(words.hashes(), words.bounds[1:-1])]
    assert [len(f) for f in found] == [2, 0, 0, 1, 2, 1]
    assert found[0][1] == found[3][0] and found[0][0] == found[4][1] and found[4][0] == found[5][0]


def test_components_match_union_find(spark):
    pick = random.Random(5)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 440)] + [(None, 1), (2, 2)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    assert {r.node: r.component for r in found.collect()} == {x: find(x) for x in root}


def test_similar_items_are_joined_over_several_rounds(spark):
    """Few pairs are linked, so pivots leave some for the last round."""
    keys = {}
    for node in range(60):
        for key in (node // 6, 100 + (node + 3) // 6):
            keys.setdefault(key, []).append(node)
    expected = list(range(60))
    for a, b in [(a, b) for group in keys.values() for a in group for b in group if a < b and (a + b) % 5 == 0]:
        low, high = sorted((expected[a], expected[b]))
        expected = [low if c == high else c for c in expected]
    postings = spark.createDataFrame([(k, n) for k, group in keys.items() for n in group], "key long, node long").coalesce(1)
    found = linking.similar_components(postings, lambda pairs: pairs.where("(a + b) % 5 = 0"))
    assert {r.node: r.component for r in found.collect()} == {
        n: c for n, c in enumerate(expected) if expected.count(c) > 1}


def test_linking_leaves_no_replaced_tables(spark):
    rows = [(key, node) for key in range(6) for node in range(key, 60, 6 - key)]
    postings = spark.createDataFrame(rows, "key long, node long")
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "tessera")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    found = linking.similar_components(postings, lambda pairs: pairs.where("a % 2 = b % 2"))
    left = set(os.listdir(folder)) - before
    assert {r.component for r in found.collect()} == {0, 1}
    assert {name.rsplit("-", 1)[0] for name in left} == {"components"} and len(left) <= 3


def test_only_own_tables_are_removed(spark, scratch):
    steps = Steps()
    spark.range(3).write.parquet(f"{scratch}/given")
    given, made = spark.read.parquet(f"{scratch}/given"), steps.write(spark.range(4), "made")
    path = made.inputFiles()[0].removeprefix("file:")
    steps.remove(given)
    assert given.count() == 3 and os.path.exists(path)
    steps.remove(made)
    assert not os.path.exists(path)


def test_edited_copies_meet_only_where_their_differences_do(spark):
    # Copies of one set with 3 or 14 of 100 elements replaced; only the first are like the original.
    original = np.arange(100, dtype=np.int64)
    rng, sets = np.random.default_rng(7), {0: original}
    for node in range(1, 81):
        new = original.copy()
        new[rng.choice(100, 3 if node % 2 else 14, replace=False)] = np.arange(14 if node % 2 == 0 else 3) + 1000 * node
        sets[node] = np.sort(new)
    sets[81] = np.sort(np.r_[sets[80][:-1], 99_999])   # like 80, not like the original
    sets[82] = np.sort(np.r_[original[17:], 500_000 + np.arange(17)])
    sets[83] = np.sort(np.r_[original[8:], 500_000 + np.arange(8)])   # like the original and 82

    def alike(a, b):
        both = len(np.intersect1d(sets[a], sets[b]))
        return 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both)

    sizes = []

    def confirm(pairs):
        rows = [(r.a, r.b) for r in pairs.collect()]
        sizes.append(len(rows))
        return spark.createDataFrame([r for r in rows if alike(*r)], "a long, b long")

    def compare(pairs):
        rows = [(r.a, r.b) for r in pairs.collect()]
        sizes.append(len(rows))
        batch = pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], names=["a", "b"])
        found = linking.compared_pairs(batch, [(sets[a], sets[b]) for a, b in rows], 80)
        return spark.createDataFrame(found.to_pylist(), linking.COMPARED)

    postings = spark.createDataFrame(
        [(int(key), node, 0, 100 if node == 0 else 1) for node, elements in sets.items() for key in elements],
        "key long, node long, traits int, weight int")
    found = linking.similar_components(postings, confirm, 20, may_link=lambda one, other: F.lit(True), compare=compare)
    names = {node: node for node in sets}
    for _ in range(4):
        for a in sets:
            for b in range(a):
                if alike(a, b):
                    names[a] = names[b] = min(names[a], names[b])
    linked = {a for a in sets if any(alike(a, b) for b in sets if a != b)}
    assert {r.node: r.component for r in found.collect()} == {a: names[a] for a in linked}
    assert names[81] == 80 and names[82] == 0
    assert sum(sizes) < 3 * len(sets)


def test_near_copies_with_odd_rows(docs):
    rows = {(r.doc_id, r.n_shingles): (r.component_id, r.kept) for r in near_copies.near_copy_components(docs, 2).collect()}
    by_id = {key[0]: value for key, value in rows.items()}
    assert by_id[1] == (1, True) and by_id[2] == (1, False) and by_id[3] == (1, False)
    assert all(by_id[k] == (k, True) for k in (4, 5, 7, 8, 9, 10)) and by_id[None] == (None, True)
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 8


def test_near_copies_of_nothing(docs):
    assert near_copies.near_copy_components(docs.limit(0)).count() == 0


def test_contamination_counts_hit_words(spark):
    passage = made_up(9, 20)
    docs = spark.createDataFrame([(1, made_up(10, 30) + " " + passage.upper() + " " + made_up(11, 30)), (2, made_up(12, 50)), (3, None),
                                  (4, "Short! item"), (5, " ".join(passage.split()[:12]))], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, "short item"), (9, None), (None, "")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, len(r.hit_words), r["items"]) for r in decontaminate.benchmark_hits(docs, items, ["doc_id"]).collect()}
    assert found == {1: (80, 20, ["7"]), 2: (50, 0, []), 3: (0, 0, []), 4: (2, 2, ["8"]), 5: (12, 0, [])}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {2, 3, 5}


def test_a_large_benchmark_is_searched_in_blocks(spark, monkeypatch):
    passages = [made_up(20 + k, 15) for k in range(4)]
    docs = spark.createDataFrame([(1, " between ".join(passages)), (2, made_up(30, 40))], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    whole = decontaminate.benchmark_hits(docs, items, ["doc_id"]).collect()
    monkeypatch.setattr(decontaminate, "PATTERN_BYTES", 10)
    parts = decontaminate.benchmark_hits(docs, items, ["doc_id"]).select(*["doc_id", "n_words", "hit_words", "items"]).collect()
    assert sorted(whole) == sorted(parts) and len(whole[0]["items"]) + len(whole[1]["items"]) == 4


def test_quality_statistics(spark):
    text = "a b c d\na b c d\n# x &\n\nend"
    docs = spark.createDataFrame([(1, text), (2, None), (3, made_up(40, 80) + ".")], "doc_id long, text string")
    rows = {r.doc_id: r for r in line_labels.text_quality(docs, line_labels.ChainModel.undecided(), ["doc_id"]).collect()}
    assert rows[1][1:7] == (12, 14, 2, 1, 8, True)
    assert rows[2].n_words == 0 and not rows[2].kept and rows[3].kept


def test_viterbi_finds_the_best_path():
    pick = np.random.default_rng(3)
    model = line_labels.ChainModel(pick.normal(size=(line_labels.MEASURES, 2)), pick.normal(size=(2, 2)))
    counts = np.array([3, 0, 1, 6])
    measures = pick.normal(size=(10, line_labels.MEASURES))
    labels, at = model.decode(measures, counts), 0
    for count in counts:
        scores = measures[at:at + count] @ model.weights
        value = lambda path: sum(scores[k, y] for k, y in enumerate(path)) + sum(model.steps[a, b] for a, b in zip(path, path[1:]))
        paths = [[n >> k & 1 for k in range(count)] for n in range(1 << count)]
        assert labels[at:at + count].tolist() == max(paths, key=value)
        at += count


def test_fitting_with_a_very_long_document(spark):
    assert line_labels.cut_sequences(np.array([3, 10, 25]), 10).tolist() == [3, 10, 10, 10, 5]
    texts = ["# x & | $\n" * 100_000, "Moss under old pine.\n" * 100_000, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 0)], "doc_id long, quality int")
    model = line_labels.fit_line_model(docs, labels)
    shares = {r.doc_id: r.content_share for r in line_labels.text_quality(docs, model, ["doc_id"]).collect()}
    assert shares[0] < 0.01 and shares[1] > 0.99 and shares[2] == shares[3] == 0


def test_quality_scores_on_held_out_documents(spark, tables):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = [r for r in quality_score.document_scores(spark, tables).collect()]
    held = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert len(held) > 30 and np.mean([a == b for a, b in held]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


def test_tokens_match_the_library_and_decode(spark):
    from tokenizers import Tokenizer

    pick = random.Random(4)
    texts = ["", None, " a<|endoftext|>B", "I'll DON'T ΑΣ İ \x1cb", "éé 123 ½!?", "ab" * 300]
    texts += ["".join(pick.choice("abcdeinthsr'ΣéÉ12 !.\n") for _ in range(pick.randrange(80))) for _ in range(200)]
    library = Tokenizer.from_file(token_ids.vocabulary_path())
    encoded = token_ids.encode_texts(spark.createDataFrame(list(enumerate(texts)), "n int, text string"), token_ids.vocabulary_path(), ["n"])
    for row in token_ids.decode_ids(encoded, token_ids.vocabulary_path(), ["n", "token_ids"]).collect():
        expected = library.encode(texts[row.n] or "", add_special_tokens=False).ids
        assert row.token_ids == expected and row.decoded == library.decode(expected, skip_special_tokens=False)


def test_archives_read_back(spark, scratch):
    pages = spark.createDataFrame([(1, "http://b.example.org/x", "same"), (2, "http://a.example.org/\r\nx", "same"), (3, None, None),
                                   (4, "http://a.example.org/", "x\r\n\r\nWARC/1.1\r\n" * 9), (None, "u", "alone")], "page_id long, url string, html string")
    web_archive.write_archives(pages, os.path.join(scratch, "warc"))
    rows = web_archive.capture_index(spark, os.path.join(scratch, "warc")).collect()
    assert {(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows} == {
        (1, "revisit", 2, 4), (2, "response", None, 4), (3, "response", None, 0), (4, "response", None, 135), (None, "response", None, 5)}
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)


def test_blocks_reach_aliases_but_not_allowed_pages(spark):
    link = '<link rel="canonical" href="http://bad.example.net/fr/1">'
    pages = spark.createDataFrame([(1, "http://bad.example.net/fr/1", ""), (2, "https://m.other.example.org/7?utm_source=x", link), (3, "http://other.example.org/7/", None),
                                   (4, "http://fine.example.com/9", link), (5, None, None), (6, "nothing", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.alias_edges(pages)).collect()}
    assert found == {1: ("net/fr/", "block"), 2: (None, "block"), 3: (None, "block"), 4: ("com/", "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_relative_links_are_resolved(spark):
    from urllib.parse import urljoin

    page = "https://a.example.org/x/y/page.html?q=1#top"
    targets = ["http://b.example.org/1", "//b.example.org/2", "/en/7", "next", "./next?a=b/../c", "../up/", "../../../root", "?p=2", "z/./../w", "mailto:x@y.example"]
    rows = [(page, t) for t in targets] + [("http://c.example.org", "first"), ("http://c.example.org", "/en")]
    found = spark.createDataFrame(rows, "page string, target string").select(url_rules.resolve(F.col("target"), F.col("page"))).collect()
    assert [r[0] for r in found] == [urljoin(*row) for row in rows]


def test_blocks_reach_relative_aliases(spark):
    pages = spark.createDataFrame([(1, "http://x.example.net/a/1", '<link rel="canonical" href="/fr/1">'), (2, "http://x.example.net/fr/1", None),
                                   (3, "http://x.example.net/a/2", '<meta http-equiv="refresh" content="0; url=1">'), (4, "http://x.example.net/a/3", "")],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, url_rules.alias_edges(pages)).collect()}
    assert found == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame([(1, "x CC-BY y\nLicensed under the Apache License, Version 2.0."), (2, None), (3, "all rights, reserved cc by cc by")], "doc_id long, text string")
    places = {r.doc_id: [tuple(p) for p in r.places] for r in licenses.phrase_places(docs, ["doc_id"]).collect()}
    assert places == {1: [(1, "cc-by")], 2: [], 3: [(3, "cc-by"), (5, "cc-by"), (0, "reserved")]}
    assert [(r.doc_id, r.line, r.label) for r in licenses.notice_blocks(docs, ["doc_id"]).collect()] == [(1, 1, "apache")]


def test_short_and_wrapped_license_notices(spark):
    wrapped = ("Redistribution and use in source and binary forms, with or without\n"
               "modification, are permitted provided that the following conditions are met:")
    narrow = "x\n" + "\n".join("# Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split())
    docs = spark.createDataFrame([(1, "a b\nReleased under the MIT License."), (2, wrapped), (3, narrow), (4, "mit einer anderen License"),
                                  (5, None)], "doc_id long, text string")
    found = {(r.doc_id, r.line, r.label) for r in licenses.notice_blocks(docs, ["doc_id"]).collect() if r.contained == 1}
    assert found == {(1, 1, "mit"), (2, 0, "bsd"), (3, 2, "mit")}


def test_secret_places_and_owners(spark):
    # Invented values in the shape of credentials.
    live, copied = "zq81mfw0ptk47vhs20dlx93b", "example0key1example2key3"
    texts = [f"é password = 'short' token: {'9f' * 10} {live}", f"see {copied}", f"again {copied}", None]
    docs = spark.createDataFrame([(k, t, f"owner{k}") for k, t in enumerate(texts)] * 2, "doc_id long, text string, source string")
    found = {(r.doc_id, r.kind, texts[r.doc_id][r.start:r.end]) for r in secrets.find_secrets(docs, "source", ["doc_id"]).collect()}
    assert found == {(0, "assign", f"token: {'9f' * 10}"), (0, "hex", "9f" * 10), (0, "token", live)}


def test_tables_with_odd_rows_run(spark, data_root):
    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    pattern = re.compile(r"[0-9a-f]{16,}")
    texts = {}
    for r in table.select("doc_id", "text").collect():
        texts.setdefault(r.doc_id, set()).add(len(pattern.findall(r.text or "")))
    rows = secrets.document_secrets(spark, folder).collect()
    assert len(rows) == table.count() and all(r.n_hex in texts[r.doc_id] for r in rows)
    assert any(r.base_sha256 == hashlib.sha256(b"").hexdigest() for r in rows)
