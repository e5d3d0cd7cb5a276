"""Time-based splits, so that a model is always evaluated on weeks after its training period."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from tierline.functions.frames import aggregate, with_columns
from tierline.model.features import (
    ALL_INPUTS,
    PRIMARY_TARGET,
    Inputs,
    trainable_condition,
)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
UNUSED = "unused"

# Cumulative fractions of the trainable weeks at which the train and validation splits end.
TRAIN_END = 0.70
VALIDATION_END = 0.85
MIN_WEEKS = 10


class InsufficientDataError(ValueError):
    """Raised when there is too little training data or the target has only one class."""


@dataclass(frozen=True)
class TrainingSet:
    """Filter condition, target, summary statistics and model inputs for a set of training rows."""

    condition: str
    target: str
    rows: int
    positives: int
    segments: tuple[str, ...]
    inputs: Inputs = ALL_INPUTS

    @property
    def has_both_outcomes(self) -> bool:
        return 0 < self.positives < self.rows

    def require_both_outcomes(self) -> None:
        if not self.has_both_outcomes:
            raise InsufficientDataError(
                f"the training rows lack an outcome of {self.target}"
            )


def build_training_sets(
    features_df: DataFrame, specs: Sequence[tuple[str, str]]
) -> list[TrainingSet]:
    """Build one training set per (condition, target) pair, computing all counts in one scan."""
    segment_counts = aggregate(
        features_df.groupBy("company_segment"),
        rows="array({})".format(
            ", ".join(f"count_if({condition})" for condition, _ in specs)
        ),
        positives="array({})".format(
            ", ".join(
                f"count_if({condition} AND {target})" for condition, target in specs
            )
        ),
    ).collect()
    return [
        TrainingSet(
            condition,
            target,
            sum(segment.rows[index] for segment in segment_counts),
            sum(segment.positives[index] for segment in segment_counts),
            tuple(
                sorted(
                    segment.company_segment
                    for segment in segment_counts
                    if segment.rows[index]
                )
            ),
        )
        for index, (condition, target) in enumerate(specs)
    ]


@dataclass(frozen=True)
class TimeSplit:
    """Chronological train/validation/test split of the weeks that have trainable reports."""

    target: str
    weeks: tuple[date, ...]

    @classmethod
    def of(cls, reports: DataFrame, target: str = PRIMARY_TARGET) -> Self:
        """Build a split from reports, collecting only the distinct weeks to the driver."""
        rows = (
            reports.filter(trainable_condition(target))
            .select("week_start")
            .distinct()
            .collect()
        )
        if not rows:
            raise InsufficientDataError(f"no report is trainable for {target}")
        if len(rows) < MIN_WEEKS:
            raise InsufficientDataError(
                f"{target} has {len(rows)} trainable weeks; a time split needs {MIN_WEEKS}"
            )
        return cls(target, tuple(sorted(row.week_start for row in rows)))

    @property
    def parts(self) -> dict[str, tuple[date, ...]]:
        """The weeks in each split. A boundary week belongs to the earlier split."""
        train_end, val_end = (
            int(len(self.weeks) * fraction) + 1
            for fraction in (TRAIN_END, VALIDATION_END)
        )
        return {
            TRAIN: self.weeks[:train_end],
            VALIDATION: self.weeks[train_end:val_end],
            TEST: self.weeks[val_end:],
        }

    def _span(self, name: str) -> str:
        weeks = self.parts[name]
        return f"week_start >= DATE '{weeks[0]}' AND week_start <= DATE '{weeks[-1]}'"

    def condition(self, *names: str) -> str:
        """Return a SQL predicate matching reports in the named splits (all splits by default)."""
        date_filter = " OR ".join(map(self._span, names or self.parts))
        return f"({trainable_condition(self.target)} AND ({date_filter}))"

    @property
    def part(self) -> str:
        """SQL expression for a report's split name, or "unused" if it is not trainable."""
        branches = " ".join(
            f"WHEN {self._span(name)} THEN '{name}'" for name in self.parts
        )
        return (
            f"if({trainable_condition(self.target)}, CASE {branches} END, '{UNUSED}')"
        )

    def label(self, reports: DataFrame, column: str = "split") -> DataFrame:
        """Add a column with each report's split name."""
        return with_columns(reports, **{column: self.part})

    def rows(self, reports: DataFrame, *names: str) -> DataFrame:
        """Filter reports to the named splits (all three by default) and add the split name."""
        return self.label(reports.filter(self.condition(*names)))

    def training_set(self, features_df: DataFrame) -> TrainingSet:
        """Build the training set for the train split."""
        return build_training_sets(features_df, [(self.condition(TRAIN), self.target)])[
            0
        ]

    def describe(self, reports: DataFrame) -> DataFrame:
        """Summarise each split's size, positive rate and week range."""
        return aggregate(
            self.rows(reports).groupBy("split"),
            row_count="count(*)",
            week_count="count(DISTINCT week_start)",
            positives=f"count_if({self.target})",
            positive_rate=f"count_if({self.target}) / count(*)",
            week_min="min(week_start)",
            week_max="max(week_start)",
        )
