"""The gradient-boosted risk model."""

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.model import boosting
from tierline.model.boosting import Block, Tree
from tierline.model.features import NUMERIC_FEATURES
from tierline.model.split import TRAIN, VALIDATION, TimeSplit
from tierline.operators.scoring import RISK
from tierline.operators.summaries import compute_quantile_edges
from tierline.session import distribute_package

MAX_TREES = 300
QUANTILES = 32


@dataclass(frozen=True)
class Binning:
    """Bins numeric features by exact training quantiles and index-encodes the segment."""

    edges: Mapping[str, Sequence[float]]
    segments: Sequence[str]

    @property
    def n_bins(self) -> list[int]:
        return [len(edges) + 1 for edges in (*self.edges.values(), self.segments)]

    def inputs(self) -> Column:
        """Build the struct column expected by ``bins``."""
        numeric_cols = (F.col(name).cast("double").alias(name) for name in self.edges)
        return F.struct(*numeric_cols, "company_segment")

    def bins(self, inputs: pa.StructArray) -> np.ndarray:
        """Return ``bins[feature, row]``. Missing values use the median; unseen segments share a bin."""
        bins = np.zeros(
            (len(self.n_bins), len(inputs)), np.min_scalar_type(max(self.n_bins))
        )
        for feature_idx, (name, edges) in enumerate(self.edges.items()):
            if edges:
                values = inputs.field(name).to_numpy(zero_copy_only=False)
                imputed = np.where(np.isfinite(values), values, edges[len(edges) // 2])
                bins[feature_idx] = np.searchsorted(edges, imputed)
        segment_idx = pc.index_in(
            inputs.field("company_segment"), pa.array(self.segments, pa.string())
        )
        bins[-1] = segment_idx.fill_null(len(self.segments)).to_numpy()
        return bins


def _to_block_rdd(
    reports_df: DataFrame, target: str, binning: Binning, log_odds: float
) -> RDD:
    """Convert reports to an RDD of ``Block`` to avoid query planning on every pass."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch[target].to_numpy(zero_copy_only=False)
            block = Block(
                binning.bins(batch["inputs"]), labels, np.full(len(batch), log_odds)
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    inputs_df = reports_df.select(binning.inputs().alias("inputs"), target)
    return inputs_df.mapInArrow(to_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


@dataclass(frozen=True)
class BoostedModel:
    """Deterministic ensemble of shallow trees over binned features and the segment."""

    kind: ClassVar[str] = "boosted"

    target: str
    binning: Binning
    base_log_odds: float
    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls, features_df: DataFrame, split: TimeSplit, max_trees: int = MAX_TREES
    ) -> Self:
        """Train ``max_trees`` trees, then truncate the ensemble to minimise validation loss."""
        distribute_package(features_df.sparkSession)
        training_set = split.training_set(features_df)
        training_set.require_both_outcomes()
        edges = compute_quantile_edges(
            features_df.filter(training_set.condition), NUMERIC_FEATURES, QUANTILES
        )
        binning = Binning(edges, training_set.segments)
        base_log_odds = math.log(
            training_set.positives / (training_set.rows - training_set.positives)
        )
        train_rdd, validation_rdd = (
            _to_block_rdd(
                split.rows(features_df, part), split.target, binning, base_log_odds
            )
            for part in (TRAIN, VALIDATION)
        )
        trees = boosting.grow_trees(train_rdd, binning.n_bins, max_trees)
        selected_trees = trees[: boosting.select_tree_count(validation_rdd, trees)]
        return cls(split.target, binning, base_log_odds, selected_trees)

    def to_document(self) -> dict[str, Any]:
        """Serialise the model to a dict of plain values that ``from_document`` can load."""
        return {
            "target": self.target,
            "features": self.binning.edges,
            "segments": list(self.binning.segments),
            "base_log_odds": self.base_log_odds,
            "trees": [tree._asdict() for tree in self.trees],
        }

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Self:
        binning = Binning(document["features"], tuple(document["segments"]))
        trees = [Tree(**tree) for tree in document["trees"]]
        return cls(document["target"], binning, document["base_log_odds"], trees)

    def predict(self, features_df: DataFrame, output_col: str = RISK) -> DataFrame:
        """Add each report's predicted probability of a bad outcome."""
        distribute_package(features_df.sparkSession)

        @F.arrow_udf("double")
        def predict_risk(inputs: pa.Array) -> pa.Array:
            log_odds = np.full(len(inputs), self.base_log_odds)
            return pa.array(
                boosting.predict_probabilities(
                    self.binning.bins(inputs), log_odds, self.trees
                )
            )

        return features_df.withColumn(output_col, predict_risk(self.binning.inputs()))
