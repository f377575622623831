"""Logistic regression model predicting which performing loans will go bad within three months."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, exists, lit, log

from counthouse.functions.columns import holds
from counthouse.functions.dates import (
    calendar_months_between,
    month_end,
    month_end_after,
)
from counthouse.functions.money import safe_divide
from counthouse.plans.lending.loans import (
    GRACE_PERIOD,
    IN_ORDER,
    is_bad,
    filter_month_end_records,
    get_latest_loan_records,
)
from counthouse.plans.models.features import clamp, feature_vector
from counthouse.workspace import materialize

HORIZON_MONTHS = 3
PRODUCT_HASH_BUCKETS = 2048

# L2 regularization strength, in units of training examples. Shrinks rare products toward the average.
PRIOR_STRENGTH = 2.0

# Reference values used to center features and impute missing amounts.
TYPICAL_LOAN_AMOUNT = 10_000
TYPICAL_UTILIZATION = 0.7

LOAN_INPUT_COLUMNS = (
    "c_produto",
    "c_situacao",
    "vl_emprestimo",
    "vl_total_util",
    "dt_abertura",
    "dt_vencimento",
)


def score_loans(loans: DataFrame, scoring_date: date) -> DataFrame:
    """Predict the `probability` of going bad for each performing loan on the month-end `scoring_date`.

    The model is trained on all month-ends whose outcome was known by that date. `went_bad` is the
    observed outcome; it is included for evaluation only and does not affect the scores.
    """
    examples = materialize(_build_examples(loans, scoring_date))
    train_df = examples.where(
        col("dt_processamento") <= month_end(scoring_date, -HORIZON_MONTHS)
    )
    scoring_df = examples.where(col("dt_processamento") == scoring_date)

    num_examples, num_bad = train_df.agg(count("*"), count_if("went_bad")).first()
    if 0 < num_bad < num_examples:
        model = _build_pipeline(num_examples).fit(
            train_df.withColumn("label", col("went_bad").cast("double"))
        )
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array(col("probability"))[1]
    else:
        # Training requires both classes, so fall back to the smoothed base rate.
        probability = lit((num_bad + 0.5) / (num_examples + 1))
    return scoring_df.select(
        "num_operacao", "went_bad", probability.alias("probability")
    )


def _build_pipeline(num_examples: int) -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["product"],
                outputCol="product_slot",
                numFeatures=PRODUCT_HASH_BUCKETS,
            ),
            VectorAssembler(
                inputCols=["measures", "product_slot"], outputCol="features"
            ),
            LogisticRegression(
                regParam=PRIOR_STRENGTH / num_examples, standardization=False
            ),
        ]
    )


def _build_examples(loans: DataFrame, end_date: date) -> DataFrame:
    """Build features and labels for performing loans at each month-end through `end_date`."""
    reporting_date = col("dt_processamento")
    horizon_end = month_end_after(reporting_date, HORIZON_MONTHS)
    # The set size is bounded by the number of reporting dates, not by the operation's row count.
    bad_dates = (
        loans.where(is_bad())
        .groupBy("num_operacao")
        .agg(collect_set(reporting_date).alias("bad_on"))
    )
    was_bad = exists("bad_on", lambda bad_date: bad_date <= reporting_date)
    went_bad = exists(
        "bad_on",
        lambda bad_date: (bad_date > reporting_date) & (bad_date <= horizon_end),
    )
    return (
        get_latest_loan_records(
            filter_month_end_records(loans).where(reporting_date <= end_date),
            LOAN_INPUT_COLUMNS,
        )
        .where(col("c_situacao").isin(IN_ORDER, GRACE_PERIOD))
        .join(bad_dates, "num_operacao", "left")
        .select(
            "num_operacao",
            reporting_date,
            col("c_produto").cast("string").alias("product"),
            feature_vector([*_numeric_features(), was_bad]).alias("measures"),
            holds(went_bad).alias("went_bad"),
        )
    )


def _numeric_features() -> list[Column]:
    """Return features centered on a typical loan and clamped to limit the effect of invalid amounts."""
    utilization = 2 * (
        clamp(safe_divide("vl_total_util", "vl_emprestimo"), 0, 1.2)
        - TYPICAL_UTILIZATION
    )
    months_to_maturity = calendar_months_between("dt_processamento", "dt_vencimento")
    return [
        utilization,
        utilization**2,
        clamp(log(col("vl_emprestimo") / TYPICAL_LOAN_AMOUNT), -4, 4),
        # Loans that are not yet open or that mature within the horizon have less time at risk.
        col("dt_abertura") > col("dt_processamento"),
        *(
            months_to_maturity.between(1, months)
            for months in range(1, HORIZON_MONTHS + 1)
        ),
    ]
