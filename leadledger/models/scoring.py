"""Lead scoring: predict which leads convert to patients."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnull, lit, log1p

from leadledger.functions.dates import as_utc, hours_between
from leadledger.functions.text import is_non_empty
from leadledger.operators.leads import CLICK_KEY, deduplicate_leads
from leadledger.operators.ordering import as_of_join
from leadledger.storage.scratch import materialize

CATEGORICAL_FEATURES = ("event_name", "channel_group", "device")
ENGAGEMENT_FEATURES = ("pages_viewed", "seconds_on_site")


def label_conversions(
    leads: DataFrame, intakes: DataFrame, within_hours: float = 720
) -> DataFrame:
    """Return leads with a click id, marked `converted` if its intake follows in `within_hours`."""
    tracked_leads = leads.where(is_non_empty("click_id"))
    with_next_intake = as_of_join(
        tracked_leads,
        intakes,
        CLICK_KEY,
        "captured_at",
        "intake_at",
        col("intake_at"),
        forward=True,
    )
    is_within_window = hours_between("captured_at", "match") <= within_hours
    return deduplicate_leads(with_next_intake).select(
        "lead_id",
        "tenant_id",
        "captured_at",
        *CATEGORICAL_FEATURES,
        *ENGAGEMENT_FEATURES,
        is_within_window.eqNullSafe(True).alias("converted"),
    )


def score_leads(labelled: DataFrame, train_before: date) -> DataFrame:
    """Train a logistic regression on leads before `train_before` and `score` the later leads.

    Training data is aggregated to one weighted row per feature and label combination, so the cost
    of each iteration is independent of the number of leads. Categorical features are hashed, so
    null and unseen values need no special handling.
    """
    features = _engagement_features()
    leads = materialize(labelled).withColumns(features)
    is_training = col("captured_at") < as_utc(train_before)
    training_leads = leads.where(is_training)
    scoring_leads = leads.where(~is_training)

    n_converted, n_total = training_leads.agg(count_if("converted"), count("*")).first()
    if n_converted in (0, n_total):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        scored = scoring_leads.withColumn(
            "score", lit((n_converted + 1) / (n_total + 2))
        )
    else:
        input_cols = [*CATEGORICAL_FEATURES, *features]
        weighted_rows = training_leads.groupBy(
            *input_cols, col("converted").cast("int").alias("label")
        ).count()
        hasher = FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=1024
        )
        regression = LogisticRegression(
            weightCol="count", regParam=10 / n_total, tol=1e-3
        )
        model = Pipeline(stages=[hasher, regression]).fit(weighted_rows)
        scored = model.transform(scoring_leads).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select("lead_id", "tenant_id", "converted", "score")


def _engagement_features() -> dict[str, Column]:
    """Return a log-scale bucket and a missing-value indicator for each engagement metric."""
    features = {}
    for name in ENGAGEMENT_FEATURES:
        features[f"{name}_level"] = F.round(log1p(greatest(name, lit(0))) * 3)
        features[f"{name}_missing"] = isnull(name).cast("double")
    return features
