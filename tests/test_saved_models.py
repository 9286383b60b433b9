"""Jobs that use saved models: recommendations against a plain count, tag suggestions, and tuning by folds."""

import numpy as np
import pytest
from conftest import DATA_ROOT
from oracle import same_rows
from tessera.plans import review_models as rm
from tessera.session import data_name, saved_folders, work_root

DATA = f"{DATA_ROOT}/sf0.01"


def versions(spark, name):
    return len(saved_folders(spark, f"{work_root(spark)}/tessera/models/{data_name(name, DATA)}"))


def test_recommendations_are_judged_with_the_saved_model(spark):
    quality = rm.recommendation_quality(spark, DATA)
    fitted = versions(spark, "review_als")
    same_rows(quality.where("method = 'popular'"), DATA, rm.POPULAR_QUALITY_CHECK)
    model = rm.saved_ratings(spark, DATA)
    known = model.pairs.where("split = 'train'").groupBy("reviewer_id").count().withColumnRenamed("count", "known")
    new = rm.unseen_by_model(model, known, 10)
    # Every reviewer gets ten products that are new to them, and none scores below one that was left out.
    scored = model.model.transform(model.encode(known.crossJoin(model.items.select("asin"))))
    scored = scored.join(model.pairs.where("split = 'train'"), ["reviewer_id", "asin"], "left_anti").toPandas()
    chosen = {tuple(r) for r in new.collect()}
    scored["chosen"] = [(r, a) in chosen for r, a in zip(scored.reviewer_id, scored.asin)]
    for _, rows in scored.groupby("reviewer_id"):
        assert rows.chosen.sum() == min(10, len(rows))
        if not rows.chosen.all():
            assert rows[rows.chosen].prediction.min() >= rows[~rows.chosen].prediction.max() - 1e-5
    assert rm.review_top_recommendations(spark, DATA).count() > 0 and versions(spark, "review_als") == fitted


def plain_auc(scores, labels):
    good, bad = scores[labels == 1], scores[labels == 0]
    return np.mean((good[:, None] > bad[None]) + 0.5 * (good[:, None] == bad[None]))
