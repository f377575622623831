"""Predict risk weights from earlier months as a better fallback than the constant default."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, isnotnull, last, lit

from counthouse.operators.skew import join_lookup
from counthouse.plans.models.features import (
    clamp,
    feature_vector,
    with_linear_prediction,
)
from counthouse.plans.profitability.revenue import DEFAULT_RISK_WEIGHT
from counthouse.workspace import materialize


def predict_risk_weights(
    margins: DataFrame, weights: DataFrame, day: date
) -> DataFrame:
    """Return `predicted_weight` and `actual_weight` for each operation with a margin on `day`.

    Fits a linear regression on the operation's last known weight, its historical mean and its
    product's mean. New operations use only the product mean. To avoid leakage, weights dated `day`
    or later are excluded from training and features.
    """
    examples = materialize(
        _build_examples(margins.where(col("dt_referencia") <= day), weights)
    )
    is_training = (col("dt_referencia") < day) & isnotnull("label")
    is_scoring = col("dt_referencia") == day
    training = examples.where(is_training)

    min_label, mean_label, max_label = training.agg(
        F.min("label"), avg("label"), F.max("label")
    ).first()
    if min_label == max_label:
        constant_weight = DEFAULT_RISK_WEIGHT if min_label is None else min_label
        predictions = examples.where(is_scoring).withColumn(
            "prediction", lit(float(constant_weight))
        )
    else:
        product_means = training.groupBy("product").agg(
            avg("label").alias("product_mean")
        )
        baseline = coalesce("product_mean", lit(mean_label))
        feature_columns = [
            coalesce("last_weight", baseline),
            coalesce("mean_weight", baseline),
            baseline,
        ]
        dataset = join_lookup(examples, product_means, "product", "left")
        dataset = dataset.withColumn("features", feature_vector(feature_columns))
        predictions = with_linear_prediction(
            dataset.where(is_scoring), dataset.where(is_training)
        )
        predictions = predictions.withColumn(
            "prediction", clamp("prediction", min_label, max_label)
        )
    return predictions.selectExpr(
        "num_operacao", "label AS actual_weight", "prediction AS predicted_weight"
    )


def _build_examples(margins: DataFrame, weights: DataFrame) -> DataFrame:
    """Build one row per operation and date, with its weight as `label` and features from prior weights."""
    labels = weights.groupBy(
        col("num_operacao").alias("operation"),
        col("dt_processamento").alias("dt_referencia"),
    ).agg(avg(col("vl_rw_rent").cast("double")).alias("label"))
    operation_window = Window.partitionBy("num_operacao").orderBy("dt_referencia")
    history_window = operation_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        margins.where(isnotnull("num_operacao"))
        .groupBy("num_operacao", "dt_referencia")
        .agg(F.min("c_produto").alias("product"))
        .withColumn("operation", col("num_operacao").cast("string"))
        .join(labels, ["operation", "dt_referencia"], "left")
        .select(
            "num_operacao",
            "dt_referencia",
            "product",
            "label",
            last("label", ignorenulls=True).over(history_window).alias("last_weight"),
            avg("label").over(history_window).alias("mean_weight"),
        )
    )
