import os
from collections import defaultdict

import numpy as np

from tessera.operators.recommend import ItemGroups, recommend
from tessera.plans import ratings


def test_taste_groups_get_their_own_movies(spark):
    far = 1 << 40        # ids beyond 32 bits that would meet if they were cut
    rows = []
    for user in range(40):
        liked = user % 2
        for movie in range(20):
            if (user // 2 + movie // 2) % 4:
                rows.append((user + far * (user % 3), movie * far, 5.0 if movie % 2 == liked else 1.0))
    rows += rows[:5]
    rows += [(-7, movie * far, 3.0) for movie in range(20)]      # has rated everything
    table = spark.createDataFrame(rows, "u_id long, m_id long, stars double")
    got = recommend(table, "u_id", "m_id", "stars", count=3).collect()
    rated, found = defaultdict(set), defaultdict(list)
    for user, movie, _ in rows:
        rated[user].add(movie)
    for row in sorted(got, key=lambda r: r["rank"]):
        found[row.u_id].append(row)
    assert set(found) == set(rated) - {-7}
    for user, best in found.items():
        assert [r["rank"] for r in best] == list(range(1, min(3, 20 - len(rated[user])) + 1))
        assert not rated[user] & {r.m_id for r in best}
        scores = [(-r.predicted_rating, r.m_id) for r in best]
        assert scores == sorted(scores)
        assert (best[0].m_id // far) % 2 == (user % far) % 2


def test_no_ratings(spark):
    empty = spark.createDataFrame([], "u long, m long, r double")
    assert recommend(empty, "u", "m", "r").count() == 0


def test_recommended_movies_are_rated_above_the_candidates(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rated, stars = defaultdict(set), defaultdict(list)
    for row in ratings.valid_ratings(spark, tables).collect():
        rated[row.user_id].add(row.movie_id)
        stars[row.movie_id].append(row.rating)
    mean = {m: sum(r) / len(r) for m, r in stars.items()}
    got = defaultdict(list)
    for row in ratings.movie_recommendations(spark, tables).collect():
        got[row.user_id].append(row.movie_id)
    assert set(got) == {u for u in rated if len(rated[u]) < len(mean)}
    average = lambda movies: sum(mean[m] for m in movies) / len(movies)
    best = [average(m) for m in got.values()]
    all_ = [average(mean.keys() - rated[u]) for u in got]
    assert all(len(m) == min(5, len(mean) - len(rated[u])) for u, m in got.items())
    assert sum(best) / len(best) >= sum(all_) / len(all_)


def test_best_items_need_few_predictions(monkeypatch):
    rng = np.random.default_rng(3)
    ids = np.arange(20_000) * 7
    base, factors = rng.normal(3.5, 0.5, len(ids)).round(1), rng.normal(0, 0.2, (len(ids), 8)).round(1)
    own = rng.normal(0, 0.3, (50, 8)).round(1)
    rated_rows, rated = np.repeat(np.arange(50), 200), rng.integers(0, len(ids), 10_000)
    rated_rows = np.append(rated_rows, np.zeros(len(ids), dtype=np.int64))      # the first has rated everything
    rated = np.append(rated, np.arange(len(ids)))
    computed, merge = [], ItemGroups._merge
    monkeypatch.setattr(ItemGroups, "_merge", staticmethod(lambda *args: (computed.append(args[3][1:].size), merge(*args))))
    items, scores = ItemGroups(ids, base, factors).best(own, rated_rows, rated, 5)
    every = own @ factors.T + base
    every[rated_rows, rated] = -np.inf
    assert (scores[0] == -np.inf).all()
    for row in range(1, 50):
        np.testing.assert_allclose(scores[row], -np.sort(-every[row])[:5])
        np.testing.assert_allclose(every[row, items[row] // 7], scores[row])
    assert sum(computed) < every.size / 4
