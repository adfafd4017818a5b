"""Physical plans: built-in jobs stay in the JVM, aggregate map-side and use top-k where they should."""

import pytest

from tessera.plans import logs, messages, payments, ratings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ratings.movie_mean_rating, ratings.genre_mean_ratings, payments.user_payment_totals,
                                 payments.payment_line_quality, logs.log_word_count, messages.hourly_error_counts,
                                 ratings.movie_rating_cogroup])
def test_no_python_in_built_in_jobs(spark, tables, job):
    plan = _plan(job(spark, tables))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("job", [ratings.movie_mean_rating, payments.user_payment_totals, logs.log_word_count])
def test_aggregations_combine_map_side(spark, tables, job):
    assert "partial_" in _plan(job(spark, tables))


def test_top_payments_is_a_top_k(spark, tables):
    assert "TakeOrderedAndProject" in _plan(payments.top_payments(spark, tables))


def test_line_parsing_happens_once_per_line(spark, tables):
    plan = _plan(ratings.movie_mean_rating(spark, tables))
    assert "Generate inline" in plan
    split_nodes = [line for line in plan.splitlines() if "split(" in line]
    assert len(split_nodes) == 1 and "Project" in split_nodes[0]
