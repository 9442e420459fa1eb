"""Census CSV exports: reading, validating and registering them.

Exports are comma-separated lines in survey order.  Two readers exist:

* :func:`lenient_rows` reads a table of lines (file_id, line_no, line) the
  way Spark's CSV source does with a declared schema and ``header`` on: the
  first non-blank line of each file is dropped, blank lines are skipped,
  fields are bound by position (missing ones null, extra ones ignored),
  text is kept verbatim and a numeric field that is not a number is null.
* :func:`validated_rows` applies the strict ingest rules: bad lines are
  quarantined with a reason instead of being read leniently.

Both are expressed as column functions over the lines table, so they run
wherever the lines are, keep line numbers, and need no files.
:func:`write_lines_as_files` and :func:`register_table` go the other way:
they lay the lines out as one text file per export and declare a catalog
table over them, read by Spark's own CSV source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import DECIMAL_PATTERN, is_blank
from tabml.sources.census import NUMERIC_SURVEY_COLUMNS, SURVEY_COLUMNS

CENSUS_DDL = ", ".join(
    f"{c} {'DOUBLE' if c in NUMERIC_SURVEY_COLUMNS else 'STRING'}" for c in SURVEY_COLUMNS)

# The header line of an export: the 15 column names joined by commas.
HEADER_TEXT = ",".join(SURVEY_COLUMNS)

# A comma and the field after it, in which pairs of double quotes may hold commas.
# A quote without a partner is an ordinary character.
_FIELD = r',((?:"[^"]*"|[^,"]++|")*+)'


def read_csv(spark: SparkSession, path: str, header: bool = True,
             schema: str = CENSUS_DDL, **options) -> DataFrame:
    """Spark's CSV source with a declared schema (never inferred)."""
    return spark.read.schema(schema).option("header", header).options(**options).csv(path)


def _without_cr(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def _typed(fields: Column, numeric_value, text_value) -> list[Column]:
    out = []
    for i, name in enumerate(SURVEY_COLUMNS):
        raw = F.try_element_at(fields, F.lit(i + 1))
        if name in NUMERIC_SURVEY_COLUMNS:
            out.append(numeric_value(raw).alias(name))
        else:
            out.append(text_value(raw).alias(name))
    return out


def lenient_rows(lines: DataFrame) -> DataFrame:
    """Rows as Spark's CSV source reads the exports (header option on).

    Files are identified by ``file_id``; within a file the first non-blank
    line is the header.  The header position per file is one small
    aggregate (one row per file) joined back.
    """
    text = lines.select("file_id", "line_no", _without_cr().alias("line"))
    kept = text.where(~is_blank("line"))
    header = kept.groupBy("file_id").agg(F.min("line_no").alias("_header_no"))
    body = kept.join(header, "file_id").where(F.col("line_no") != F.col("_header_no"))
    fields = F.split(F.col("line"), ",", -1)
    typed = _typed(fields,
                   lambda raw: F.trim(raw).try_cast("double"),
                   lambda raw: F.when(raw != F.lit(""), raw))
    return body.select("file_id", "line_no", *typed)


def _clean_text(raw: Column) -> Column:
    t = F.trim(raw)
    return F.when((t != F.lit("")) & (t != F.lit("?")), t)


def _numeric_ok(raw: Column) -> Column:
    t = F.trim(raw)
    return (t == F.lit("")) | (t == F.lit("?")) | t.rlike(DECIMAL_PATTERN)


def validated_lines(lines: DataFrame) -> DataFrame:
    """Every non-skipped line with its fields, a verdict and a reason.

    Skipped: blank lines and a file's line 1 when it is the header text.
    A line is good with exactly 15 fields (commas inside double quotes do
    not split; the quotes are removed) and numeric fields that are '?',
    empty or a decimal number.
    """
    text = lines.select("file_id", "line_no", _without_cr().alias("line"))
    skipped = is_blank("line") | ((F.col("line_no") == 1) & (F.col("line") == F.lit(HEADER_TEXT)))
    # The quote-aware split costs time quadratic in the line length, so it is
    # used only on lines that hold a quote.
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_FIELD), F.lit(1)),
                         lambda f: F.regexp_replace(f, '"', ""))
    parts = F.when(F.col("line").contains('"'), quoted).otherwise(F.split(F.col("line"), ",", -1))
    with_parts = text.withColumn("skipped", skipped).withColumn("fields", parts)
    n = F.size("fields")
    bad_numeric = [F.when(~_numeric_ok(F.try_element_at(F.col("fields"), F.lit(i + 1))),
                          F.lit(f"not a number: {c}"))
                   for i, c in enumerate(SURVEY_COLUMNS) if c in NUMERIC_SURVEY_COLUMNS]
    reason = (F.when(n < 15, F.concat(F.lit("too few fields: "), n.cast("string")))
              .when(n > 15, F.concat(F.lit("too many fields: "), n.cast("string")))
              .otherwise(F.coalesce(*bad_numeric)))
    return with_parts.withColumn("reason", F.when(~F.col("skipped"), reason))


def typed_from_validated(checked: DataFrame) -> DataFrame:
    good = checked.where(~F.col("skipped") & F.col("reason").isNull())

    def numeric(raw):
        t = F.trim(raw)
        return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return good.select("file_id", "line_no", *_typed(F.col("fields"), numeric, _clean_text))


def validated_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows, quarantined lines, per-file line counts)."""
    return outputs_of_checked(validated_lines(lines))


def outputs_of_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed rows, quarantined lines, per-file line counts) of checked lines."""
    good = typed_from_validated(checked)
    quarantine = (checked.where(F.col("reason").isNotNull())
                  .select("file_id", "line_no", F.col("line").alias("text"), "reason"))
    counts = checked.groupBy("file_id").agg(
        F.sum((~F.col("skipped") & F.col("reason").isNull()).cast("long")).alias("good_lines"),
        F.sum(F.col("skipped").cast("long")).alias("skipped_lines"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("quarantined_lines"))
    return good, quarantine, counts


def write_lines_as_files(lines: DataFrame, folder: str) -> str:
    """Write each export (file_id) as one text file, lines in order.

    Rows are hash-partitioned by file_id, so all lines of an export are
    written by one task into ``file_id=<id>/``, sorted by line number.
    """
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.select("file_id", "line_no", "line").repartition(n, "file_id")
     .sortWithinPartitions("file_id", "line_no").select("file_id", "line")
     .write.partitionBy("file_id").text(folder))
    return folder


def register_table(spark: SparkSession, name: str, path: str, schema: str = CENSUS_DDL,
                   header: bool = True) -> DataFrame:
    """Replace the catalog table ``name`` by a CSV table over ``path``.

    The old definition is dropped first; as an external table its files are
    kept.  The schema is declared, never inferred.  Files in sub-folders are
    read as data, not as partitions.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    quoted = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING CSV "
              f"OPTIONS (path '{quoted}', header '{str(header).lower()}', "
              f"recursiveFileLookup 'true')")
    return named_table(spark, name)



def named_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table with the files that its folder holds now, not those that
    the session remembers from an earlier read."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
