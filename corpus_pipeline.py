"""From raw documents to a mixed, tokenized corpus.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on;
its result is written before the next stage reads it, so a lost executor never
costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import byte_pairs, mixing, near_duplicates, quality, secrets
from tabml.llm.text import count_words
from tabml.session import new_folder
from tabml.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that break a rule of the current quality policy."""
    return quality.rule_ledger(docs).where(quality.passes(quality.CURRENT)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and all without id.

    Of rows that repeat both id and text one is kept."""
    work = new_folder(spark, "near-duplicates")
    (near_duplicates.near_duplicates(docs).groupBy("doc_id")
     .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
     .where("doc_id is not null and (not kept or rows > 1)").write.parquet(f"{work}/found"))
    found = spark.read.parquet(f"{work}/found")
    # A table of its own, so that its small size is known and texts need not move.
    found.where("kept").select("doc_id").write.parquet(f"{work}/repeated")
    repeated = docs.join(spark.read.parquet(f"{work}/repeated"), "doc_id", "left_semi").select(docs.columns)
    return (docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
            .union(repeated.dropDuplicates(["doc_id", "text"])))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mark; every document stays."""
    text = secrets.redact(F.col("text"), F.col("secret_spans"))
    return (secrets.scan_secrets(docs).withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' word counts meet their targets."""
    return mixing.take(mixing.mix(docs, count_words(F.col("text")))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return byte_pairs.with_tokens(docs.select("doc_id", "lang", "source", "text")).select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
        (F.col("decoded") == text).alias("round_trip"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, work = read_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
