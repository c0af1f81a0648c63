import pytest
from pyspark.sql import functions as F

from kiln.operators.profile import histogram
from kiln.plans import trips
from kiln.streaming.common import table_stream


@pytest.mark.parametrize("keys", [[], ["part"]])
def test_stream_reads_a_folder_table(spark, tmp_path, keys):
    spark.range(40).withColumn("part", F.col("id") % 2).repartition(3).write.partitionBy(*keys).parquet(f"{tmp_path}/things.parquet")
    query = (table_stream(spark, str(tmp_path), "things", 1).writeStream.format("memory").queryName(f"seen{len(keys)}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table(f"seen{len(keys)}").select("id").distinct().count() == 40


def test_histogram_counts_match_its_edges(spark):
    values = [1 + k * 59 / 240 for k in range(241)]
    bins = histogram(spark.createDataFrame([(v,) for v in values], "v double"), "v", 20).orderBy("bin").collect()
    assert [b.n for b in bins] == [sum(b.lo <= v and (v < b.hi or b.bin == 19) for v in values) for b in bins]


def test_month_without_training_rows_is_not_scored(spark, root):
    assert trips.score_month(spark, root, 2024, 1).isEmpty()
