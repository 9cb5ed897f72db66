"""Classification metrics of binary hazard predictions, computed as Spark aggregations.

Every metric derives from one pass of counts (the confusion matrix) except the ROC
AUC, which is exact: it sums, over distinct scores, positives times the negatives
ranked below (ties counted half), with running sums that no task computes alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelwatch.operators.quantiles import running_sums

CONFUSION_COLUMNS = ["true_negative", "false_positive", "false_negative", "true_positive"]


def confusion_matrix(df: DataFrame, label: str = "target", prediction: str = "predicted_label") -> DataFrame:
    """One row of four counts, zeros included, whatever classes occur."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).cast("long").alias("true_negative"),
        F.count_if((y == 0) & (p == 1)).cast("long").alias("false_positive"),
        F.count_if((y == 1) & (p == 0)).cast("long").alias("false_negative"),
        F.count_if((y == 1) & (p == 1)).cast("long").alias("true_positive"),
    )


def _ratio_or_zero(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def binary_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 (0 when undefined), false-alarm and miss rates (NULL when undefined)."""
    tn, fp, fn, tp = (F.col(c) for c in CONFUSION_COLUMNS)
    n = tn + fp + fn + tp
    return confusion.select(
        F.try_divide((tp + tn).cast("double"), n.cast("double")).alias("accuracy"),
        _ratio_or_zero(tp, tp + fp).alias("precision"),
        _ratio_or_zero(tp, tp + fn).alias("recall"),
        _ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        F.try_divide(fp.cast("double"), (fp + tn).cast("double")).alias("false_alarm_rate"),
        F.try_divide(fn.cast("double"), (fn + tp).cast("double")).alias("miss_rate"),
    )


def roc_auc(df: DataFrame, label: str = "target", score: str = "score") -> DataFrame:
    """Exact ROC AUC with ties counted half: one row of positives, negatives and roc_auc.

    NULL when either class is absent. Scores are grouped first; each distinct score counts
    its positives times the negatives below it.
    """
    per_score = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.lit(0).alias("g"), F.col(score).alias("x")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    agg = running_sums(per_score, ["neg"]).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))).alias("_u"),
    )
    p, n = F.col("positives"), F.col("negatives")
    return agg.select(p, n, F.when((p > 0) & (n > 0), F.col("_u") / (p.cast("double") * n.cast("double"))).alias("roc_auc"))


def _per_class_rows(df: DataFrame, label: str, prediction: str) -> DataFrame:
    cm = confusion_matrix(df, label, prediction)
    tn, fp, fn, tp = (F.col(c) for c in CONFUSION_COLUMNS)
    n = tn + fp + fn + tp
    classes = cm.select(
        F.explode(F.array(
            F.struct(F.lit("0").alias("label"), tn.alias("hit"), (tn + fn).alias("predicted"),
                     (tn + fp).alias("support")),
            F.struct(F.lit("1").alias("label"), tp.alias("hit"), (tp + fp).alias("predicted"),
                     (tp + fn).alias("support")),
        )).alias("c"),
        n.alias("n"),
    ).select("c.*", "n").where((F.col("predicted") + F.col("support")) > 0)
    prec = _ratio_or_zero(F.col("hit"), F.col("predicted"))
    rec = _ratio_or_zero(F.col("hit"), F.col("support"))
    rows = classes.select(
        "label", prec.alias("precision"), rec.alias("recall"), "support", "n", "hit",
    ).withColumn(
        "f1_score", _ratio_or_zero(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    summary = rows.agg(
        F.first("n").alias("n"),
        F.sum("hit").alias("hits"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1_score") * F.col("support")).alias("wf"),
    )
    total = F.col("n").cast("double")
    def row(label, precision, recall, f1, order):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1_score"),
                        F.col("n").cast("long").alias("support"), F.lit(order).alias("_o"))

    none = F.lit(None).cast("double")
    extra = summary.select(F.explode(F.array(
        row("accuracy", none, none, F.try_divide(F.col("hits").cast("double"), total), 3),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 4),
        row("weighted avg", F.try_divide(F.col("wp"), total), F.try_divide(F.col("wr"), total),
            F.try_divide(F.col("wf"), total), 5),
    )).alias("r")).select("r.*").where(F.col("support") > 0)
    class_rows = rows.select("label", "precision", "recall", "f1_score", F.col("support").cast("long"),
                             F.col("label").cast("int").alias("_o"))
    return class_rows.unionByName(extra)


def per_class_report(df: DataFrame, label: str = "target", prediction: str = "predicted_label") -> DataFrame:
    """Per class ('0', '1' where they occur in labels or predictions): precision, recall, F1
    and support; then 'accuracy', 'macro avg' and 'weighted avg' rows. Undefined ratios are 0."""
    return _per_class_rows(df, label, prediction).orderBy("_o").drop("_o")


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Combine one-row results side by side (an equi-join on a constant key, one row each)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def evidence_report(
    scored: DataFrame,
    model_name: str,
    main_signal: str,
    horizon_minutes: int,
    threshold: float | None,
    label: str = "target",
    prediction: str = "predicted_label",
    score: str = "score",
) -> DataFrame:
    """The hold-out evidence report as one row of nested structs."""
    cm = confusion_matrix(scored, label, prediction)
    bm = binary_metrics(cm)
    auc = roc_auc(scored, label, score)
    ordered = F.sort_array(F.collect_list(F.struct("_o", "label", "precision", "recall", "f1_score", "support")))
    report = _per_class_rows(scored, label, prediction).agg(
        F.transform(ordered, lambda r: F.struct(
            r.label.alias("label"), r.precision.alias("precision"), r.recall.alias("recall"),
            r.f1_score.alias("f1_score"), r.support.alias("support"),
        )).alias("classification_report")
    )
    rows = scored.agg(F.count(F.lit(1)).cast("long").alias("test_rows"))
    return (
        one_row_join(rows, cm, bm, auc.select("roc_auc"), report)
        .select(
            F.lit(model_name).alias("model_name"),
            F.lit(main_signal).alias("main_signal"),
            F.lit(horizon_minutes).cast("int").alias("prediction_horizon_minutes"),
            F.lit(threshold).cast("double").alias("hazard_threshold"),
            "test_rows",
            F.struct("accuracy", "precision", "recall", "f1_score", "roc_auc", "false_alarm_rate", "miss_rate")
            .alias("metrics"),
            F.struct(*CONFUSION_COLUMNS).alias("confusion_matrix"),
            "classification_report",
        )
    )
