"""The record of training runs, as Parquet tables partitioned by run and trial."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.session import utc_now
from platewise.sources import files

# Sentinel trial number for the results of a run's final, refitted model.
REFIT_TRIAL_NO = -1


def write_importance_csv(importance_df: DataFrame, path: str) -> None:
    """Write feature importances (one row per feature) to a single CSV file, ordered by rank."""
    ranked_rows = sorted(
        importance_df.select("importance_rank", "feature", "mean_abs_shap").collect()
    )
    csv_body = "".join(
        f"{feature},{importance:.6f}\n" for _, feature, importance in ranked_rows
    )
    files.write_text(
        importance_df.sparkSession, path, f"feature,mean_abs_shap\n{csv_body}"
    )


class TrainingRun:
    """Access to one run's partitions of the tables under `folder`. Omit `run_id` to start a new run."""

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.spark = spark
        self.folder = folder
        self.run_id = run_id or f"{utc_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def path(self, table: str, trial_no: int) -> str:
        """Return the path of a trial's partition of `table`."""
        return f"{self.folder}/{table}/run_id={self.run_id}/trial_no={trial_no}"

    def write(self, table: str, trial_no: int, df: DataFrame) -> DataFrame:
        """Write a trial's rows and read them back. Trials have separate partitions and can write concurrently."""
        path = self.path(table, trial_no)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def has(self, table: str, trial_no: int) -> bool:
        """Return whether a trial's partition of `table` exists."""
        return files.exists(self.spark, self.path(table, trial_no))

    def read_trial(self, table: str, trial_no: int) -> DataFrame:
        """Read a trial's partition of `table`."""
        return self.spark.read.parquet(self.path(table, trial_no))

    def read(self, table: str) -> DataFrame:
        """Read all of this run's partitions of `table`, with `trial_no` as the first column."""
        run_df = self.spark.read.parquet(f"{self.folder}/{table}/run_id={self.run_id}")
        return run_df.select("trial_no", *run_df.drop("trial_no").columns)
