"""The logistic regression risk model, which can be stored as a readable table of term weights.

Scoring is a single SQL expression over a report's columns and its segment weight, so it needs no
feature vector or Python UDF.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.frames import (
    with_columns,
    with_isolated_column,
    create_local_df,
)
from tierline.functions.numeric import clip, double
from tierline.model import newton
from tierline.model.features import NUMERIC_FEATURES, PRIMARY_TARGET
from tierline.model.preprocessing import Preprocessing, FeatureScale, with_segment_value
from tierline.model.split import TrainingSet
from tierline.operators.scoring import RISK
from tierline.operators.weeks import COMPANY_WEEK
from tierline.sources.schemas import MODEL_TERMS

INTERCEPT = "intercept"
SEGMENT_PREFIX = "segment="

# The objective is mean logistic loss plus this factor times the sum of squared weights.
L2_PENALTY = 0.01
LOGIT_LIMIT = 35.0
MAX_REASON_CODES = 3

_IDENTITY_SCALE = FeatureScale(0.0, 0.0, 1.0)


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression over standardised features, with one weight per segment."""

    kind: ClassVar[str] = "logistic"

    target: str
    preprocessing: Preprocessing
    intercept: float
    weights: Mapping[str, float]
    segment_weights: Mapping[str, float]

    @classmethod
    def fit_all(
        cls, features_df: DataFrame, training_sets: Sequence[TrainingSet]
    ) -> list[Self]:
        """Fit one model per training set by minimising the L2-regularised loss over its rows."""
        if not training_sets:
            return []
        for training_set in training_sets:
            training_set.require_both_outcomes()
        preprocessors = Preprocessing.fit_all(features_df, training_sets)
        solutions = newton.minimise_loss(
            features_df, training_sets, preprocessors, L2_PENALTY
        )
        return [
            cls(
                training_set.target,
                preprocessor,
                intercept,
                dict(zip(preprocessor.scales, weights)),
                dict(
                    zip(
                        preprocessor.segments,
                        weights[len(preprocessor.scales) :],
                        strict=True,
                    )
                ),
            )
            for training_set, preprocessor, (intercept, *weights) in zip(
                training_sets, preprocessors, solutions
            )
        ]

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> Self:
        """Load a model from a table of terms, ignoring unknown and non-finite terms."""
        rows = terms_df.selectExpr(*MODEL_TERMS.columns).collect()
        valid_terms = {
            row.term: row
            for row in rows
            if None not in row and all(math.isfinite(value) for value in row[1:])
        }
        numeric_terms = [
            valid_terms[name] for name in NUMERIC_FEATURES if name in valid_terms
        ]
        segment_weights = {
            term.removeprefix(SEGMENT_PREFIX): valid_terms[term].weight
            for term in sorted(valid_terms)
            if term.startswith(SEGMENT_PREFIX)
        }
        scales = {
            row.term: FeatureScale(row.fill_value, row.center, row.spread or 1.0)
            for row in numeric_terms
        }
        return cls(
            PRIMARY_TARGET,
            Preprocessing(scales, tuple(segment_weights)),
            valid_terms[INTERCEPT].weight if INTERCEPT in valid_terms else 0.0,
            {row.term: row.weight for row in numeric_terms},
            segment_weights,
        )

    def to_terms(self, spark: SparkSession) -> DataFrame:
        """Export the model as a table with one row per term."""
        scales = self.preprocessing.scales
        rows = [
            (INTERCEPT, *_IDENTITY_SCALE, self.intercept),
            *((name, *scales[name], weight) for name, weight in self.weights.items()),
            *(
                (SEGMENT_PREFIX + segment, *_IDENTITY_SCALE, weight)
                for segment, weight in self.segment_weights.items()
            ),
        ]
        return create_local_df(spark, rows, MODEL_TERMS.ddl)

    def to_document(self) -> dict[str, Any]:
        """Serialise the model to a dict of plain values that ``from_document`` can load."""
        scales = self.preprocessing.scales
        return {
            "target": self.target,
            "features": {name: scale._asdict() for name, scale in scales.items()},
            "segments": list(self.preprocessing.segments),
            "coefficients": {
                "intercept": self.intercept,
                "weights": self.weights,
                "segment_weights": self.segment_weights,
            },
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        scales = {
            name: FeatureScale(**scale) for name, scale in document["features"].items()
        }
        preprocessor = Preprocessing(scales, tuple(document["segments"]))
        return cls(document["target"], preprocessor, **document["coefficients"])

    def predict(self, features_df: DataFrame, output_col: str = RISK) -> DataFrame:
        """Add each report's predicted probability of a bad outcome. Unseen segments get weight 0."""
        weighted_df = with_segment_value(
            features_df.drop(output_col), output_col, self.segment_weights
        )
        weighted_terms = (
            self.preprocessing.weighted(*term) for term in self.weights.items()
        )
        logit = " + ".join(
            [double(self.intercept), *weighted_terms, f"coalesce({output_col}, 0D)"]
        )
        probability = f"1 / (1 + exp(-{clip(output_col, -LOGIT_LIMIT, LOGIT_LIMIT)}))"
        return with_columns(
            with_isolated_column(weighted_df, output_col, logit),
            **{output_col: probability},
        )

    def reasons(
        self, features_df: DataFrame, max_reasons: int = MAX_REASON_CODES
    ) -> DataFrame:
        """Return one row for each of a report's top risk-increasing features, breaking ties by name.

        ``added_log_odds`` is the contribution relative to the feature's ``center``. A report has
        fewer than ``max_reasons`` rows if fewer features increase its risk.
        """
        contributions = ", ".join(
            f"struct(-{self.preprocessing.weighted(name, weight)} AS relief, '{name}' AS feature)"
            for name, weight in self.weights.items()
        )
        array_expr = f"CAST(array({contributions}) AS array<struct<relief: double, feature: string>>)"
        top_reasons = f"slice(sort_array(filter({array_expr}, effect -> effect.relief < 0)), 1, {max_reasons})"
        return features_df.selectExpr(
            *COMPANY_WEEK, f"posexplode({top_reasons})"
        ).selectExpr(
            *COMPANY_WEEK,
            "pos + 1 AS reason_no",
            "col.feature",
            "-col.relief AS added_log_odds",
        )
