"""Where jobs run from a data folder keep their outputs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerlens.session import checkpoint_root, work_dir

DATABASE = "ledgerlens"


def output_root(spark: SparkSession) -> str:
    """A new output folder under the shared checkpoint folder for one run of
    a job, so that what earlier runs have returned stays readable."""
    return work_dir(spark, "outputs")


def model_root(spark: SparkSession) -> str:
    """Where trained models stay for later jobs of this session."""
    return f"{checkpoint_root(spark).rstrip('/')}/models"
