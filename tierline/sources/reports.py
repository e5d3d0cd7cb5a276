"""Read weekly reports, either submitted by companies or built by the dataset job."""

from pyspark.sql import DataFrame, SparkSession

from tierline import policy
from tierline.functions.frames import with_columns
from tierline.sources.schemas import WEEKLY_DATASET, WEEKLY_REPORTS
from tierline.sources.tables import read_path, stored_columns


def as_reports(dataset_df: DataFrame) -> DataFrame:
    """Convert a weekly dataset's 0/1 labels to the report format: boolean, null until available."""
    return with_columns(
        dataset_df,
        **{
            f"bad_outcome_{weeks}w": f"if(label_available_{weeks}w, bad_outcome_{weeks}w = 1, NULL)"
            for weeks in policy.HORIZONS
        },
    )


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read weekly reports or a weekly dataset from Parquet or CSV into the report format."""
    if "label_available_8w" in stored_columns(spark, path):
        return as_reports(read_path(spark, path, WEEKLY_DATASET))
    return read_path(spark, path, WEEKLY_REPORTS)
