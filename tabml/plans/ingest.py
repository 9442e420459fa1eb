"""Jobs that turn census CSV exports into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.operators.models import persisted
from tabml.session import new_folder
from tabml.sources.csv_lines import (lenient_rows, outputs_of_checked, register_table,
                                     validated_lines, write_lines_as_files)
from tabml.sources.tables import CENSUS_LINES, read_table

USED_COLUMNS = ["income", "age", "fnlwgt", "education_num", "capital_gain", "capital_loss",
                "hours_per_week", "workclass", "education", "relationship", "race", "sex"]

CENSUS_TABLE = "census_exports"


def ingest_exports(spark: SparkSession, lines: DataFrame, folder: str) -> dict[str, str]:
    """Validate export lines; write typed rows, quarantine and per-file counts.

    Returns the paths written under ``folder``.
    """
    paths = {"rows": f"{folder}/rows", "quarantine": f"{folder}/quarantine",
             "counts": f"{folder}/line_counts"}
    # The three outputs read the same checked lines; keep them for the writes.
    with persisted(validated_lines(lines)) as checked:
        good, quarantine, counts = outputs_of_checked(checked)
        good.write.parquet(paths["rows"])
        quarantine.write.parquet(paths["quarantine"])
        counts.write.parquet(paths["counts"])
    return paths


def census_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed 15-column census rows from the exports; bad lines quarantined."""
    lines = read_table(spark, folder, CENSUS_LINES)
    paths = ingest_exports(spark, lines, new_folder(spark, "census_ingest"))
    return spark.read.parquet(paths["rows"])


def csv_scan_reference_options(spark: SparkSession, folder: str) -> DataFrame:
    """Exports read as Spark's CSV source reads them with header on."""
    return lenient_rows(read_table(spark, folder, CENSUS_LINES))


def export_and_register(spark: SparkSession, lines: DataFrame, name: str = CENSUS_TABLE,
                        folder: str | None = None) -> DataFrame:
    """Write the exports as files and (re)declare the named table over them."""
    folder = folder or new_folder(spark, "census_exports")
    write_lines_as_files(lines, folder)
    return register_table(spark, name, folder)


def register_census_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the named census table over the export files; read it by name."""
    return export_and_register(spark, read_table(spark, folder, CENSUS_LINES))


def select_used_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Label, numerics and categoricals of the registered table, uncleaned."""
    return register_census_table(spark, folder).select(*USED_COLUMNS)
