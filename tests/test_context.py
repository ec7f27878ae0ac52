"""The per-session run cache: shared fits, release, and restarts."""

from reviewrec.plans.context import Run, run_for


def test_run_is_shared_and_released(spark, odd):
    run = run_for(spark, odd)
    assert run_for(spark, odd + "/") is run
    staged = run.staged
    assert staged.count() > 0
    users, items = run.index
    assert users.is_cached and items.is_cached
    run.release()
    assert not users.is_cached
    assert "staged" not in run.__dict__ and "index" not in run.__dict__
    assert run.staged.count() == staged.count()


def test_ratings_are_staged_without_texts(spark, odd):
    run = Run(spark, odd)
    ratings = run.ratings
    assert "text" not in ratings.columns and "staged" not in run.__dict__
    assert sorted(map(str, ratings.collect())) == sorted(map(str, run.staged.drop("text").collect()))
    run.release()
    assert "ratings" not in run.__dict__


def test_a_new_run_object_starts_empty(spark, odd):
    fresh = Run(spark, odd)
    assert not any(k in fresh.__dict__ for k in ("staged", "index", "sentiment", "factors"))
