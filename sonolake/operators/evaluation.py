"""Exact evaluation metrics for binary classifiers, computed from rows of ``model``, ``score`` and a 0/1 ``target``.

``models`` always lists the model names in ascending order of preference: ties go to the later model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    collect_list,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from sonolake.functions.numeric import ratio
from sonolake.functions.records import record
from sonolake.operators.series import Series
from sonolake.schemas import BIGINT, DOUBLE, STRING, schema
from sonolake.workspace import materialize, create_small_df

DECISION_THRESHOLD = 0.5

_SCORE_COUNTS_SCHEMA = schema(
    model=STRING, score=DOUBLE, positives=BIGINT, negatives=BIGINT
)


def predicts_positive(score: Column | str) -> Column:
    """Return true if the score is strictly above the decision threshold."""
    return (col(score) if isinstance(score, str) else score) > DECISION_THRESHOLD


def _to_score_counts(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Convert rows to class counts, adding a zero-count, null-score row per model so that every model has a result."""
    target = col("target").cast("bigint")
    counts_df = scored_df.select(
        "model", "score", target.alias("positives"), (1 - target).alias("negatives")
    )
    return counts_df.union(
        create_small_df(
            scored_df.sparkSession,
            [(model, None, 0, 0) for model in models],
            _SCORE_COUNTS_SCHEMA,
        )
    )


def _confusion_aggregates() -> list[Column]:
    def count_predictions(count_col: str, predicted: bool) -> Column:
        return F.sum(
            when(predicts_positive("score") == predicted, col(count_col)).otherwise(0)
        )

    return [
        count_predictions("positives", True).alias("tp"),
        count_predictions("negatives", True).alias("fp"),
        count_predictions("positives", False).alias("fn"),
        count_predictions("negatives", False).alias("tn"),
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": ratio(tp, tp + fp),
        "recall": ratio(tp, tp + fn),
        "f1_score": ratio(2 * tp, 2 * tp + fp + fn),
    }


def _cumulative_score_counts(
    scored_df: DataFrame, models: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return class counts per distinct score and cumulative counts at or above each score. Ties are grouped first."""
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    counts_df = materialize(
        _to_score_counts(scored_df, models).groupBy("model", "score").agg(*sums)
    )
    keyed_df = counts_df.withColumn("_falling", -col("score"))
    sum_exprs = {
        "point_no": col("score").isNotNull().cast("int"),
        "positives_so_far": col("positives"),
        "negatives_so_far": col("negatives"),
    }
    return counts_df, Series.of(keyed_df, "model", ["_falling"]).running_totals(
        keyed_df, sum_exprs
    )


def compute_confusion_counts(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` for each model."""
    return (
        _to_score_counts(scored_df, models)
        .groupBy("model")
        .agg(*_confusion_aggregates())
    )


def build_confusion_matrix(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the four cells of each model's confusion matrix, including those with a zero count."""
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    structs = [
        record(actual=actual, predicted=pred, row_count=col(name))
        for name, (actual, pred) in cells.items()
    ]
    return compute_confusion_counts(scored_df, models).select(
        "model", inline(array(*structs))
    )


def evaluate(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's confusion counts, accuracy, class 1 metrics, exact ``roc_auc`` and ``is_best`` by F1."""
    _, cumulative_df = _cumulative_score_counts(scored_df, models)
    # For each negative, count the positives with a higher score. Ties count as half.
    concordant_pairs = F.sum(
        col("negatives") * (col("positives_so_far") - col("positives") / 2)
    )
    roc_auc = try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )
    counts_df = cumulative_df.groupBy("model").agg(
        *_confusion_aggregates(), roc_auc.alias("roc_auc")
    )

    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    metrics = {
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
        **_class_metrics(tp, fp, fn),
    }
    row_struct = struct(
        "model",
        tp,
        fp,
        fn,
        tn,
        *[value.alias(name) for name, value in metrics.items()],
        "roc_auc",
    )
    rank_key = struct(
        metrics["f1_score"], array_position(lit(list(models)), col("model"))
    )
    summary_df = counts_df.agg(
        collect_list(row_struct).alias("lines"), max_by("model", rank_key).alias("best")
    )
    metrics_df = summary_df.select(inline("lines"), "best")
    return metrics_df.withColumn("is_best", col("model") == col("best")).drop("best")


def build_classification_report(
    scored_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return per-class precision, recall, F1 and support, plus accuracy and the macro and weighted averages."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    class_0 = _class_metrics(tn, fn, fp)
    class_1 = _class_metrics(tp, fp, fn)
    n_neg = tn + fp
    n_pos = tp + fn
    total = tp + fp + fn + tn
    null_metric = lit(None).cast("double")
    report = {
        "0": (class_0, n_neg),
        "1": (class_1, n_pos),
        "accuracy": (
            {
                "precision": null_metric,
                "recall": null_metric,
                "f1_score": ratio(tp + tn, total),
            },
            total,
        ),
        "macro_avg": (
            {name: (class_0[name] + class_1[name]) / 2 for name in class_1},
            total,
        ),
        "weighted_avg": (
            {
                name: ratio(class_0[name] * n_neg + class_1[name] * n_pos, total)
                for name in class_1
            },
            total,
        ),
    }
    structs = [
        record(report_row=label, **metrics, support=support)
        for label, (metrics, support) in report.items()
    ]
    return compute_confusion_counts(scored_df, models).select(
        "model", inline(array(*structs))
    )


def compute_roc_curve(scored_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's ROC curve: the origin as point 0, then one point per distinct score in descending order."""
    counts_df, cumulative_df = _cumulative_score_counts(scored_df, models)
    totals_df = counts_df.groupBy("model").agg(
        *[F.sum(name).alias(f"all_{name}") for name in ("positives", "negatives")]
    )

    def cumulative_rate(name: str) -> Column:
        return when(col("point_no") == 0, 0.0).otherwise(
            try_divide(f"{name}_so_far", f"all_{name}")
        )

    # The totals have only one row per model, so they are safe to broadcast.
    return cumulative_df.join(broadcast(totals_df), "model").select(
        "model",
        "point_no",
        col("score").alias("threshold"),
        cumulative_rate("negatives").alias("false_positive_rate"),
        cumulative_rate("positives").alias("true_positive_rate"),
    )
