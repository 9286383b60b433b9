import math
from pyspark.sql import functions as F
from tessera.plans import news_models as nm
from tessera.plans import review_models as rm


def test_rating_model_and_recommendations(spark, sf001, tmp_path):
    rep = rm.review_rating_recommender(spark, sf001, str(tmp_path / "als")).first()
    assert rep.n_scored == rep.n_test - rep.n_cold and rep.rmse is not None and rep.rmse >= 0
    recs = rm.review_top_recommendations(spark, sf001).collect()
    by = {}
    for r in recs:
        by.setdefault(r.reviewer_id, []).append(r)
    for rows in by.values():
        rows.sort(key=lambda r: r.rank)
        scores = [r.score for r in rows]
        assert scores == sorted(scores, reverse=True)
        assert len({r.asin for r in rows}) == len(rows) <= 5
    train = rm.rating_pairs(spark, sf001).where("split = 'train'")
    assert len(by) == train.select("reviewer_id").distinct().count()
    cands = rm.review_rank_candidates(spark, sf001).collect()
    assert [r.rank for r in cands] == list(range(1, len(cands) + 1))
    assert len(cands) == train.select("asin").distinct().count()


def test_text_classifiers(spark, sf001, tmp_path):
    rows = rm.review_recommend_classifier(spark, sf001, str(tmp_path / "rec")).collect()
    assert [r.model for r in rows] == rm.TEXT_MODELS
    assert all(0 <= r.accuracy <= 1 and 0 <= r.weighted_f1 <= 1 for r in rows)
    stars = rm.review_star_classifier(spark, sf001, str(tmp_path / "stars")).collect()
    assert {r["class"] for r in stars} <= {"like", "neutral", "not_like"}
    assert all(0 <= r.recall <= 1 for r in stars)


def test_fake_news(spark, sf001, tmp_path):
    rows = nm.fake_news_classifier(spark, sf001, str(tmp_path / "fn")).collect()
    assert [r.model for r in rows] == nm.NEWS_MODELS
    assert all(0 <= r.accuracy <= 1 for r in rows)


def test_fake_news_beats_majority_class(spark, sf001, tmp_path):
    rows = nm.fake_news_classifier(spark, sf001, str(tmp_path / "fn2")).collect()
    test = nm.labelled_articles(spark, sf001).where("split = 'test'")
    share = test.agg(F.avg("label")).first()[0]
    majority = max(share, 1 - share)
    assert max(r.accuracy for r in rows) > majority


def test_als_scores_are_factor_dot_products(spark, sf001):
    fitted = rm.fit_ratings(spark, sf001)
    users = {r.id: r.features for r in fitted.model.userFactors.collect()}
    items = {r.id: r.features for r in fitted.model.itemFactors.collect()}
    recs = fitted.model.recommendForAllUsers(3).collect()
    assert recs
    for r in recs[:20]:
        for rec in r.recommendations:
            dot = sum(a * b for a, b in zip(users[r.user], items[rec.item]))
            assert math.isclose(dot, rec.rating, rel_tol=1e-4, abs_tol=1e-5)
