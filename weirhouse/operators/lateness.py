"""Predict whether events arrived late when their client time is unavailable."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.times import client_time, lag_seconds
from weirhouse.runtime import collect_bounded, create_local_dataframe
from weirhouse.settings import DEFAULT_SETTINGS
from weirhouse.sinks.location import Workspace

_CATEGORICAL_COLUMNS = ("event_type", "app.platform", "app.app_version")
NUM_HASH_FEATURES = 1 << 16

_log = logging.getLogger(__name__)


def is_late(threshold_seconds: int = DEFAULT_SETTINGS.trigger_seconds) -> Column:
    """Return whether an event's lag exceeds ``threshold_seconds``; null without a client time."""
    return lag_seconds("kafka_ingest_time", client_time()) > threshold_seconds


@dataclass(frozen=True)
class LatenessModel:
    """Logistic regression on an event's type, platform, app version and experiments.

    Each feature, such as ``event_type=sync``, is hashed into one of ``NUM_HASH_FEATURES`` buckets,
    and ``weights`` maps each bucket to its log-odds coefficient. All features therefore contribute,
    regardless of cardinality. Null is treated as a separate category.
    """

    intercept: float
    weights: Mapping[int, float]

    @classmethod
    def fit(
        cls,
        events_df: DataFrame,
        label_column: str = "is_late",
        max_iterations: int = 200,
    ) -> "LatenessModel":
        """Train on rows with a non-null label, grouping identical rows into one weighted example."""
        examples_df = (
            events_df.filter(F.col(label_column).isNotNull())
            .groupBy(
                "event_type",
                "app",
                "experiments",
                F.col(label_column).cast("double").alias("label"),
            )
            .count()
            .select(
                _hash_features().cast("array<string>").alias("slots"), "label", "count"
            )
        )
        # Add one example per class so the fit is defined even for single-class or empty data.
        prior_df = create_local_dataframe(
            events_df.sparkSession,
            [([str(NUM_HASH_FEATURES)], label, 1) for label in (0.0, 1.0)],
            "slots array<string>, label double, count bigint",
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.003, maxIter=max_iterations
        )
        # Materializing matches the partition count to the data size, keeping each iteration fast.
        with Workspace(events_df.sparkSession, "examples") as workspace:
            training_df = workspace.materialize(examples_df.union(prior_df))
            buckets_df = training_df.select(F.explode("slots")).distinct()
            vocabulary = sorted(
                bucket
                for (bucket,) in collect_bounded(
                    buckets_df, "slots", NUM_HASH_FEATURES + 1
                )
            )
            vectorizer = CountVectorizerModel.from_vocabulary(
                vocabulary, "slots", "features"
            )
            model = estimator.fit(vectorizer.transform(training_df))
        if model.summary.totalIterations >= max_iterations:
            _log.warning(
                "the lateness model has not converged in %d iterations", max_iterations
            )
        weights = zip(
            map(int, vocabulary), model.coefficients.toArray().tolist(), strict=True
        )
        return cls(model.intercept, dict(weights))

    def probability(self) -> Column:
        """Return the predicted probability that an event is late."""
        weights_csv = ",".join(
            str(self.weights.get(bucket, 0)) for bucket in range(NUM_HASH_FEATURES)
        )
        weights = F.split(F.lit(weights_csv), ",").cast("array<double>")
        log_odds = F.aggregate(
            _hash_features(),
            F.lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + F.exp(-log_odds))


def _hash_features() -> Column:
    categories = F.array(
        *(F.concat_ws("=", F.lit(name), name) for name in _CATEGORICAL_COLUMNS)
    )
    experiments = F.transform(
        F.sort_array(F.array_distinct(F.coalesce("experiments", F.array()))),
        lambda name: F.concat_ws("=", F.lit("experiment"), name),
    )
    features = F.concat(categories, experiments)
    return F.transform(
        features, lambda feature: F.pmod(F.hash(feature), F.lit(NUM_HASH_FEATURES))
    )
