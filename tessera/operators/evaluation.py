"""Model evaluation from confusion counts and ranks, each metric named for what it is.

Every metric here is computed from one aggregation over the scored rows (a
confusion table, or score-level counts for AUC), never from one job per metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import running_sums


def confusion_counts(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", rows: str | None = None
) -> DataFrame:
    """Rows per (label, prediction) cell; ``rows`` names a column that says how many rows each one stands for."""
    return scored.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        (F.sum(rows) if rows else F.count(F.lit(1))).alias("n")
    )


def binary_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction", positive=1) -> DataFrame:
    """TP, TN, FP, FN, accuracy, precision, recall and F1 of the positive class in one aggregate."""
    y, p = F.col(label) == F.lit(positive), F.col(prediction) == F.lit(positive)
    c = scored.agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
    )
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(
        "tp", "tn", "fp", "fn",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("accuracy"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).cast("double").alias("f1"),
    )


def multiclass_metrics(
    scored: DataFrame, label: str = "label", prediction: str = "prediction", rows: str | None = None
) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 over the classes with support.

    Per-class precision is 0 when the class is never predicted and F1 is 0 when
    precision and recall are both 0.
    """
    cells = confusion_counts(scored, label, prediction, rows)
    support = cells.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("support"))
    predicted = cells.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    hits = cells.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("n").alias("hits"))
    per = support.join(predicted, "c", "left").join(hits, "c", "left").fillna(0, ["predicted", "hits"])
    prec = F.when(F.col("predicted") > 0, F.col("hits") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.col("hits") / F.col("support")
    per = per.withColumn("p", prec).withColumn("r", rec).withColumn(
        "f", F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    )
    total = F.sum("support")
    return per.agg(
        (F.sum("hits") / total).alias("accuracy"),
        (F.sum(F.col("p") * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(F.col("f") * F.col("support")) / total).alias("weighted_f1"),
    )


def per_class_quality(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per true class: test rows, recall, and precision (NULL if the class is never predicted)."""
    cells = confusion_counts(scored, label, prediction)
    support = cells.groupBy(F.col("label").alias("c")).agg(F.sum("n").alias("n"))
    predicted = cells.groupBy(F.col("prediction").alias("c")).agg(F.sum("n").alias("predicted"))
    hits = cells.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("c"), F.col("n").alias("hits"))
    per = support.join(predicted, "c", "left").join(hits, "c", "left").fillna(0, ["hits"])
    return per.select(
        "c",
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(F.col("hits"), F.col("predicted")).cast("double").alias("precision"),
        (F.col("hits") / F.col("n")).cast("double").alias("recall"),
    )


def rank_auc(scored: DataFrame, label: str = "label", score: str = "score", positive=1) -> DataFrame:
    """Area under the ROC curve: P(score of a random positive > that of a random negative), ties 1/2.

    Computed from counts per distinct score (a mergeable aggregate) and a
    running sum over ranges of the sorted score levels, so no task sorts them all.
    Columns: positives, negatives, auc (NULL if a class is empty).
    """
    y = F.col(label) == F.lit(positive)
    levels = scored.groupBy(F.col(score).alias("s")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")
    )
    levels = running_sums(levels, [F.col("s")], {"neg_so_far": "neg"})
    tot = levels.agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_so_far") - 0.5 * F.col("neg"))).alias("wins"),
    )
    return tot.select(
        F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.coalesce("negatives", F.lit(0).cast("bigint")).alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("wins") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )
