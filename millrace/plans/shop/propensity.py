"""Purchase propensity scoring based on visitors' page views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import quote_identifiers
from millrace.operators.reshape import pivot_count
from millrace.session import stored
from millrace.sources.datasets import load

# Checkout steps are excluded from the features to avoid target leakage.
BROWSING_PAGES = (
    "main mattresses pillows original premium foam down reviews warranty delivery faq email_coupon careers press"
).split()


def build_visitor_features(events: DataFrame) -> DataFrame:
    """Build one row per visitor with a purchase label, a holdout flag and view counts per page."""
    event_counts = pivot_count(
        events.where("user_id IS NOT NULL"),
        ["user_id"],
        "event_name",
        ["finalize", *BROWSING_PAGES],
    )
    return event_counts.selectExpr(
        "user_id",
        "finalize IS NOT NULL AS bought",
        "right(user_id, 1) IN ('0', '1') AS held_out",
        *[f"coalesce({page}, 0) AS {page}" for page in BROWSING_PAGES],
    )


def fit_propensity_model(
    train_df: DataFrame, label_col: str, count_cols: Sequence[str]
) -> Column:
    """Fit a logistic regression on log1p-transformed counts and return the predicted probability as an expression.

    Identical rows are aggregated into one example weighted by their count, so each iteration scans less data.
    """
    features = [f"log1p({name})" for name in quote_identifiers(count_cols)]
    weighted_df = stored(
        train_df.groupBy(
            F.col(label_col).cast("double").alias("label"),
            *quote_identifiers(count_cols),
        ).count()
    )
    positive_rate = weighted_df.selectExpr("sum(label * count) / sum(count)").first()[0]
    if positive_rate is None or positive_rate in (0, 1):
        return F.lit(0.5 if positive_rate is None else positive_rate)
    examples = weighted_df.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, features)))
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4).fit(
        examples
    )
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{weight!r}D * {feature}"
        for weight, feature in zip(weights, features, strict=True)
    ]
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")


def score_visitors(events: DataFrame) -> DataFrame:
    """Train a model on the visitors outside the holdout set, then score all visitors."""
    visitors = stored(build_visitor_features(events))
    score = fit_propensity_model(
        visitors.where("NOT held_out"), "bought", BROWSING_PAGES
    )
    return visitors.select("user_id", "bought", "held_out", score.alias("score"))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each visitor's purchase probability, holding out a fifth of visitors for model evaluation."""
    return score_visitors(load(spark, data_dir, "web_events"))
