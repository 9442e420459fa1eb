"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

CENSUS_RECORDS = "census_records"
CENSUS_LINES = "census_lines"
SCORED_ROWS = "scored_rows"
EXPERIMENT_DIRS = "experiment_dirs"
TRACKED_RUNS = "tracked_runs"
RUN_PARAMS = "run_params"
RUN_METRICS = "run_metrics"
RUN_TAGS = "run_tags"
STAGE_METADATA = "stage_metadata"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def as_instants(df: DataFrame) -> DataFrame:
    """Read wall-clock (NTZ) timestamps as UTC instants (``timestamp``)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c)
                       for c in df.columns])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table; column pruning and filters reach the scan.

    Timestamps are stored without a zone and mean UTC; they are read as
    ``timestamp`` values (the session zone is UTC).
    """
    return as_instants(spark.read.parquet(table_path(folder, name)))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parquet rows under ``path``; none if nothing was written there yet.

    Any other failure to read is raised, so that damaged or forbidden files
    never pass for an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
