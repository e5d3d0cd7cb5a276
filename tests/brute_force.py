"""Brute-force, single-node reference implementations of the risk model and its metrics."""

import numpy as np
import pandas as pd

from tests.compare import connect_duckdb
from tierline.plans.models_sql import SPLIT_REPORTS
from tierline.plans.scores_sql import FEATURES

KEY = ["company_id", "week_start"]


def index_by_company_week(df: pd.DataFrame) -> pd.DataFrame:
    """Return the DataFrame indexed and sorted by company and week."""
    return (
        df.assign(week_start=pd.to_datetime(df.week_start)).set_index(KEY).sort_index()
    )


def load_reports(data_dir: str) -> pd.DataFrame:
    """Load all reports with their features and dataset split using the reference SQL."""
    with connect_duckdb(data_dir) as connection:
        return index_by_company_week(connection.sql(SPLIT_REPORTS).df())


class ReferenceLogisticRegression:
    """L2-regularized logistic regression, fitted iteratively with a fixed Hessian upper bound."""

    def __init__(self, rows, target="bad_outcome_8w", features=FEATURES, segment=True):
        self.features = list(features)
        self.segments = sorted(set(rows.company_segment)) if segment else []
        self.fill = self._numbers(rows).median().fillna(0)
        imputed = self._numbers(rows).fillna(self.fill)
        self.center = imputed.mean()
        self.spread = imputed.std().where(imputed.nunique() > 1, 1)

        design = self._design(rows)
        labels = rows[target].to_numpy(float)
        penalty = np.diag([0] + [0.02] * (design.shape[1] - 1))
        inv_hessian_bound = np.linalg.inv(design.T @ design / (4 * len(rows)) + penalty)
        self.weights = np.zeros(design.shape[1])
        for _ in range(2000):
            errors = 1 / (1 + np.exp(-design @ self.weights)) - labels
            gradient = design.T @ errors / len(rows) + penalty @ self.weights
            self.weights -= inv_hessian_bound @ gradient
        assert np.abs(gradient).max() < 1e-9

    def _numbers(self, rows):
        return rows[self.features].astype(float).replace([np.inf, -np.inf], np.nan)

    def _design(self, rows):
        standardised = (
            self._numbers(rows).fillna(self.fill) - self.center
        ) / self.spread
        segment_indicators = [
            rows.company_segment == segment for segment in self.segments
        ]
        return np.column_stack([np.ones(len(rows)), standardised, *segment_indicators])

    def terms(self) -> dict[str, float]:
        names = [
            "intercept",
            *self.features,
            *(f"segment={name}" for name in self.segments),
        ]
        return dict(zip(names, self.weights, strict=True))

    def predict(self, rows) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(rows) @ self.weights))


def roc_auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def average_precision(labels, scores) -> float:
    """Return the mean precision at each positive, by descending score. Ties keep input order."""
    ranked = np.asarray(labels, bool)[np.argsort(-np.asarray(scores), kind="stable")]
    return float(
        np.mean([ranked[: rank + 1].mean() for rank in np.flatnonzero(ranked)])
    )
