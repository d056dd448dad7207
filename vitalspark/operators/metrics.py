"""Evaluation of binary predictions: confusion counts, derived rates and ROC AUC.

All metrics aggregate a scored frame grouped by caller-chosen columns (model, split, ...),
in one pass for the counts. The positive class is 1. A rate whose denominator is empty is
NULL. AUC is exact: over all pairs of one positive and one negative row, the share where the
positive scores higher, ties counting one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.prefix import sums_before, score_bucket
from vitalspark.operators.rows import rows_where


def valid_pair(label: Column, prediction: Column) -> Column:
    """Rows that enter the confusion counts: label 0 or 1 and prediction 0.0 or 1.0."""
    return label.isin(0, 1) & prediction.isin(0.0, 1.0)


def confusion_counts(
    df: DataFrame,
    by: list[str],
    label: str = "label",
    prediction: str = "prediction",
    keep_empty: bool = False,
) -> DataFrame:
    """n, tp, fp, tn, fn per group, over rows with label 0/1 and prediction 0.0/1.0.

    Groups without such rows are dropped unless `keep_empty`, which keeps them with zeros.
    """
    y, p = F.col(label), F.col(prediction)
    ok = valid_pair(y, p)
    out = df.groupBy(*by).agg(
        F.count_if(ok).alias("n"),
        F.count_if(ok & (y == 1) & (p == 1.0)).alias("tp"),
        F.count_if(ok & (y == 0) & (p == 1.0)).alias("fp"),
        F.count_if(ok & (y == 0) & (p == 0.0)).alias("tn"),
        F.count_if(ok & (y == 1) & (p == 0.0)).alias("fn"),
    )
    return out if keep_empty else out.filter(F.col("n") > 0)


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def accuracy() -> Column:
    return ratio(F.col("tp") + F.col("tn"), F.col("n"))


def sensitivity() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fn"))


def specificity() -> Column:
    return ratio(F.col("tn"), F.col("tn") + F.col("fp"))


def precision() -> Column:
    return ratio(F.col("tp"), F.col("tp") + F.col("fp"))


def f1_positive() -> Column:
    return ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy, sensitivity, specificity, precision and f1 to confusion counts."""
    return counts.select(
        "*",
        accuracy().alias("accuracy"),
        sensitivity().alias("sensitivity"),
        specificity().alias("specificity"),
        precision().alias("precision"),
        f1_positive().alias("f1"),
    )


def crosstab(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Label-by-prediction counts in wide form: one row per group and true label."""
    y, p = F.col(label), F.col(prediction)
    return (
        df.filter(valid_pair(y, p))
        .groupBy(*by, y.alias("label"))
        .agg(F.count_if(p == 0.0).alias("pred_0"), F.count_if(p == 1.0).alias("pred_1"))
    )


def score_counts(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Positive and negative counts per group and distinct score, for rows that enter AUC."""
    y, s = F.col(label), F.col(score)
    rows = df.filter(y.isin(0, 1) & s.isNotNull() & ~F.isnan(s))
    # Plain sums, so that both readers of these counts share one exchange (see `outcomes`).
    return rows.groupBy(*by, s.alias("_score")).agg(
        F.sum(F.when(y == 1, F.lit(1)).otherwise(F.lit(0))).alias("pos"),
        F.sum(F.when(y == 0, F.lit(1)).otherwise(F.lit(0))).alias("neg"),
    )


def auc_from_counts(counts: DataFrame, by: list[str], order: str, bucket: Column) -> DataFrame:
    """n_pos, n_neg and exact AUC per group from (group, order, pos, neg) rows.

    AUC = sum over distinct scores of pos * (negatives below + negatives tied / 2) / (P * N).
    """
    ranked = sums_before(counts, by, order, bucket, ["neg"])
    area = F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") / 2.0)
    out = ranked.groupBy(*by).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(area).alias("_area")
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return out.select(*by, F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"))


def roc_auc(df: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC per group of the class-1 score; rows with label 0/1 and a real score."""
    counts = score_counts(df, by, score, label)
    return auc_from_counts(counts, by, "_score", score_bucket(F.col("_score")))


def roc_auc_binned(
    df: DataFrame, by: list[str], score: str = "score", label: str = "label", bins: int = 1000
) -> DataFrame:
    """ROC AUC after grouping the distinct scores of each group into at most `bins` runs.

    Consecutive distinct scores are put in runs of equal size, as MLlib's binary metrics
    do, and scores in one run count as tied. n_pos and n_neg stay exact.
    """
    counts = score_counts(df, by, score, label).withColumn("_one", F.lit(1))
    ranked = sums_before(counts, by, "_score", score_bucket(F.col("_score")), ["_one"])
    distinct = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_distinct"))
    binned = (
        ranked.join(distinct, by)
        .withColumn("_bin", F.floor(F.col("_one_before") * bins / F.col("_distinct")).cast("int"))
        .groupBy(*by, "_bin")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    )
    out = auc_from_counts(binned, by, "_bin", F.floor(F.col("_bin") / 64).cast("int"))
    return out.withColumnRenamed("auc", "auc_binned")


def outcomes(df: DataFrame, by: list[str], score: str = "score", label: str = "label",
             prediction: str = "prediction") -> DataFrame:
    """Positive and negative label counts per group, score and predicted class.

    The predicted class is a function of the score, so this table is hardly larger than
    the distinct scores, and both the confusion counts and the exact AUC derive from it:
    the input is read and aggregated once for every figure.
    """
    y = F.col(label)
    # Plain sums rather than count_if: count_if is rewritten with generated alias names,
    # which stop the two readers of this table from sharing one exchange.
    return df.groupBy(*by, F.col(score).alias("_score"), F.col(prediction).alias("_pred")).agg(
        F.sum(F.when(y == 1, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("pos"),
        F.sum(F.when(y == 0, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("neg"),
    )


def evaluate(df: DataFrame, by: list[str], score: str = "score", label: str = "label",
             prediction: str = "prediction", keep_empty: bool = True) -> DataFrame:
    """Confusion counts, rates and exact AUC per group in one pass over the input.

    Counts use rows with label 0/1 and prediction 0.0/1.0; AUC uses rows with label 0/1 and
    a real score. With `keep_empty`, every group with any row is reported. With no grouping
    columns the result is one overall row.
    """
    if not by:
        overall = evaluate(df.withColumn("_all", F.lit(0)), ["_all"], score, label, prediction, keep_empty)
        return overall.drop("_all")
    table = outcomes(df, by, score, label, prediction)
    p, pos, neg = F.col("_pred"), F.col("pos"), F.col("neg")
    valid = p.isin(0.0, 1.0)

    def total(cond: Column, col: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, col)), F.lit(0)).cast("bigint")

    counts = table.groupBy(*by).agg(
        total(valid, pos + neg).alias("n"),
        total(valid & (p == 1.0), pos).alias("tp"),
        total(valid & (p == 1.0), neg).alias("fp"),
        total(valid & (p == 0.0), neg).alias("tn"),
        total(valid & (p == 0.0), pos).alias("fn"),
    )
    if not keep_empty:
        counts = counts.filter(F.col("n") > 0)
    s = F.col("_score")
    # Filtering through a generator keeps this filter above the shared aggregate, so both
    # branches read one exchange instead of scanning and aggregating the input twice.
    scored = rows_where(table, s.isNotNull() & ~F.isnan(s) & ((pos + neg) > 0)).groupBy(*by, "_score").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    auc = auc_from_counts(scored, by, "_score", score_bucket(s)).select(*by, "auc")
    return with_rates(counts).join(auc, by, "left")
