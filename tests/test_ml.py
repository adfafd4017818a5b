"""Text features and classifiers: brute-force hashing, exact TF-IDF, accuracy invariants."""

import collections
import math

from pyspark.sql import functions as F

from tessera.plans import flowers, texts


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit in plain Python, as a signed integer."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed & mask
    full = len(data) // 4 * 4
    for i in range(0, full, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail, k = data[full:], 0
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if tail:
        k ^= tail[0]
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def _brute_counts(spark, tables, buckets):
    rows = texts.text_tokens(spark, tables).filter(F.col("tokens").isNotNull()).collect()
    out = {}
    for r in rows:
        c = collections.Counter(murmur3_32(t.encode("utf-8")) % buckets for t in r.tokens)
        out[r.id] = c
    return out


def test_hashed_term_counts_match_murmur3(spark, tables):
    want = _brute_counts(spark, tables, 1000)
    got = collections.defaultdict(dict)
    for r in texts.hashed_term_counts(spark, tables).collect():
        got[r.id][r.bucket] = r["count"]
    assert {k: dict(v) for k, v in want.items() if v} == dict(got)


def test_tfidf_weights_match_formula(spark, tables):
    counts = _brute_counts(spark, tables, 2000)
    n = len(counts)
    df = collections.Counter(b for c in counts.values() for b in c)
    got = {(r.id, r.bucket): r.weight for r in texts.tfidf_features(spark, tables).collect()}
    want = {(i, b): c * math.log((n + 1) / (df[b] + 1)) for i, cs in counts.items() for b, c in cs.items()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_text_classifier_scores_unlabelled_rows(spark, tables):
    all_texts = texts._texts(spark, tables)
    model = texts.fit_text_classifier(all_texts)
    train = all_texts.filter(F.col("text").isNotNull() & F.col("label").isNotNull())
    scored = texts.score_texts(model, train).join(train.select("id", "label"), "id")
    accuracy = scored.filter(F.col("prediction") == F.col("label")).count() / scored.count()
    assert accuracy >= 0.8
    out = texts.text_classifier(spark, tables).collect()
    unlabelled = all_texts.filter(F.col("text").isNotNull() & F.col("label").isNull()).count()
    assert len(out) == unlabelled
    for r in out:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_word2vec_gives_five_numbers_per_text(spark, tables):
    rows = texts.word2vec_vectors(spark, tables).collect()
    assert rows and all(len(r.vector) == 5 for r in rows)


def test_flower_split_is_stable_and_complete(spark, tables):
    a = sorted(tuple(r) for r in flowers.flower_split(spark, tables).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in flowers.flower_split(spark, tables).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
    n = flowers.counted_flowers(spark, tables).count()
    assert len(a) == n
    share = sum(1 for _, p in a if p == "test") / n
    assert abs(share - 0.3) <= 4 * math.sqrt(0.21 / n)


def test_flower_classifiers_beat_thresholds(spark, tables):
    net = flowers.elastic_net_run(spark, tables)
    p = net.predictions
    assert p.filter("species = predicted_species").count() >= 0.75 * p.count()
    assert net.coefficients.count() >= 2 and set(net.metrics) == {"f1", "accuracy"}
    tree = flowers.tree_run(spark, tables)
    p = tree.predictions
    assert p.filter("species = predicted_species").count() >= 0.85 * p.count()


def test_species_index_order(spark, tables):
    rows = sorted(flowers.species_index(spark, tables).collect(), key=lambda r: r.label_index)
    ordered = sorted(rows, key=lambda r: (-r.rows, r.species))
    assert [r.species for r in rows] == [r.species for r in ordered]
    assert [r.label_index for r in rows] == [float(i) for i in range(len(rows))]


def test_flower_report_has_quality_and_parameters(spark, tables):
    rows = {(r.model, r.figure, r.species, r.feature): r.value for r in flowers.flower_model_report(spark, tables).collect()}
    assert rows["elastic_net", "accuracy", None, None] >= 0.75 and rows["tree", "accuracy", None, None] >= 0.85
    species = {k[2] for k in rows if k[1] == "intercept"}
    assert len(species) >= 2
    assert {k[2:] for k in rows if k[1] == "coefficient"} == {(s, i) for s in species for i in range(4)}
    assert any(v for k, v in rows.items() if k[1] == "coefficient")


def test_search_index_positions_and_own_splitter(spark):
    from tessera.plans.texts import search_index

    texts = ["b a  B\ta", "", None, " ", "Straße x\nx", "one " * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {(r.term, r.id): r.positions for r in search_index(rows).collect()}
    assert got == {("b", 0): [1, 4], ("a", 0): [2, 5], ("straße", 4): [1], ("x", 4): [2, 3],
                   ("one", 5): list(range(1, 5001))}
    pairs = {(r.term, r.id): r.positions for r in search_index(
        rows.limit(1), lambda text: [text[i:i + 2].strip() for i in range(0, len(text), 2)]).collect()}
    assert pairs == {("b", 0): [1, 3], ("a", 0): [2, 4]}


def test_tuning_keeps_the_best_classifier(spark, tables, scratch):
    from pyspark.ml import PipelineModel

    from tessera.plans.texts import tune_text_classifier
    from tessera.sources.tables import read_table

    texts = read_table(spark, tables, "labelled_texts")
    rows = tune_text_classifier(texts, f"{scratch}/model", candidates=(0.01, 1.0), folds=3).collect()
    training = texts.where("text is not null and label is not null").count()
    assert [r.rows_scored for r in rows] == [training] * 2
    best = max(rows, key=lambda r: (r.accuracy, r.regularization))
    assert [r.regularization for r in rows if r.chosen] == [best.regularization]
    assert PipelineModel.load(f"{scratch}/model").stages[-1].getRegParam() == best.regularization


def test_reports_lie_beside_the_predictions(spark, tables, scratch):
    from tessera.plans import flowers

    run = flowers.elastic_net_run(spark, tables)
    predictions = flowers.write_predictions("elastic_net", run, scratch + "/net")
    report = spark.read.parquet(scratch + "/net/report").collect()
    assert predictions.count() == next(r.value for r in report if r.figure == "test_lines") > 0
    assert {r.figure for r in report} == {"test_lines", "accuracy", "weighted_f1", "intercept", "coefficient"}
