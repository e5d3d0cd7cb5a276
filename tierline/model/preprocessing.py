"""Imputation, standardisation and one-hot encoding, fitted on training rows only."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.frames import with_isolated_column, create_local_df
from tierline.functions.numeric import double, is_finite
from tierline.model.features import NUMERIC_FEATURES, SCORE_FEATURES
from tierline.model.split import TrainingSet
from tierline.operators.lookup import join_lookup
from tierline.operators.summaries import VALUES_PER_TASK, ColumnSummary, summarise
from tierline.operators.weeks import COMPANY_WEEK

# Spark scans map literals linearly, so use a join above this number of segments.
MAX_LITERAL_SEGMENTS = 64


def with_segment_value(
    features_df: DataFrame, name: str, values: Mapping[str, float]
) -> DataFrame:
    """Add a column with the value mapped to each report's segment, or null if it is unmapped."""
    if len(values) <= MAX_LITERAL_SEGMENTS:
        segment_map = F.create_map(
            *(F.lit(item) for entry in values.items() for item in entry)
        )
        segment_value = F.try_element_at(
            segment_map.cast("map<string, double>"), "company_segment"
        )
        return features_df.withColumn(name, segment_value)
    schema = f"company_segment string, {name} double"
    lookup_df = create_local_df(features_df.sparkSession, values.items(), schema)
    if features_df.isStreaming:
        return features_df.join(lookup_df, "company_segment", "left")
    return join_lookup(
        features_df, lookup_df, ["company_segment"], spread_by=COMPANY_WEEK
    )


class FeatureScale(NamedTuple):
    """Imputation value and standardisation parameters for a feature."""

    fill_value: float
    center: float
    spread: float

    @classmethod
    def of(cls, stats: ColumnSummary) -> Self:
        """Build a scale from the median and the post-imputation mean and sample standard deviation.

        All imputed values are equal, so their effect is derived from their count without a second
        scan. A constant feature gets a spread of 1.
        """
        row_count = stats.present + stats.missing
        missing_ratio = stats.missing / max(row_count, 1)
        shift = stats.median - stats.mean
        sum_of_squares = stats.present * (
            stats.variance + missing_ratio * shift * shift
        )
        stddev = math.sqrt(sum_of_squares / max(row_count - 1, 1))
        return cls(stats.median, stats.mean + missing_ratio * shift, stddev or 1.0)


def compute_feature_scales(
    train_df: DataFrame, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute each feature's missing count, exact median, and post-imputation mean and spread."""
    (summaries,) = summarise(
        train_df, NUMERIC_FEATURES, values_per_task=values_per_task
    )
    return create_local_df(
        train_df.sparkSession,
        [
            (name, stats.missing, *FeatureScale.of(stats))
            for name, stats in summaries.items()
        ],
        "feature string, missing_count bigint, fill_value double, center double, spread double",
    )


@dataclass(frozen=True)
class Preprocessing:
    """Transforms report features into model inputs."""

    scales: Mapping[str, FeatureScale]
    segments: Sequence[str]

    @classmethod
    def fit_all(
        cls, features_df: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[Self]:
        """Fit one preprocessor per training set, sharing scans across all sets."""
        conditions = list(dict.fromkeys(dataset.condition for dataset in training_sets))
        summaries = dict(
            zip(conditions, summarise(features_df, NUMERIC_FEATURES, conditions))
        )
        return [
            cls(
                {
                    name: FeatureScale.of(summaries[dataset.condition][name])
                    for name in dataset.inputs.numeric
                },
                dataset.segments if dataset.inputs.segment else (),
            )
            for dataset in training_sets
        ]

    def filled(self, name: str) -> str:
        """Return SQL for a feature with missing values imputed. The result is never null."""
        if name in SCORE_FEATURES:
            return name
        return f"if({is_finite(f'double({name})')}, {name}, {double(self.scales[name].fill_value)})"

    def standardised(self, name: str) -> str:
        """Return SQL for an imputed and standardised feature."""
        _, center, spread = self.scales[name]
        return f"(({self.filled(name)} - {double(center)}) / {double(spread)})"

    def weighted(self, name: str, weight: float) -> str:
        """Return SQL for ``standardised`` times a weight, dividing on the driver, not per row."""
        _, center, spread = self.scales[name]
        return f"({self.filled(name)} - {double(center)}) * {double(weight / spread)}"

    def with_segment_vector(self, features_df: DataFrame, name: str) -> DataFrame:
        """Add a one-hot segment vector. Segments unseen in training are encoded as all zeros."""
        size = len(self.segments)
        index_sql = f"int({name})"
        indices = {segment: float(index) for index, segment in enumerate(self.segments)}
        one_hot_sql = f"concat(array_repeat(0, {index_sql}), array(1), array_repeat(0, {size - 1} - {index_sql}))"
        vector_sql = f"coalesce({one_hot_sql}, array_repeat(0, {size}))"
        return with_isolated_column(
            with_segment_value(features_df, name, indices), name, vector_sql
        )
