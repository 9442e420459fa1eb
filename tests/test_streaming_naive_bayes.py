import pytest
from pyspark.sql import functions as F

from tabml.plans.training import fit_naive_bayes
from tabml.streaming.naive_bayes import streaming_naive_bayes


def model(df):
    return {(r.label, r.slot): (r.slot_name, pytest.approx(r.log_prob, abs=1e-9)) for r in df.collect()}


def test_the_model_equals_a_fresh_fit_whatever_has_arrived(spark, sf001, tmp_path):
    """Rows arrive newest first in part, in several batches, with a stop between."""
    records = spark.read.parquet(f"{sf001}/census_records.parquet").persist()
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    part = F.pmod(F.xxhash64("person_id", "loaded_at", "hours_per_week"), F.lit(3))
    for parts in ([2], [0, 1]):
        records.where(part.isin(parts)).repartition(2).write.mode("append").parquet(f"{folder}/census_records.parquet")
        streamed = streaming_naive_bayes(spark, folder, work, max_files=2)
        fresh = model(fit_naive_bayes(spark, folder))
        assert model(streamed) == fresh and len(fresh) > 50
    # Started again without new rows, and with repeated ones, it stays the same.
    records.limit(200).write.mode("append").parquet(f"{folder}/census_records.parquet")
    assert model(streaming_naive_bayes(spark, folder, work)) == fresh
