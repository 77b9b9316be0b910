import datetime as dt
import json

from pyspark.sql import functions as F

from shelfscope.functions.times import normalize_metric_time
from shelfscope.operators.quality_reports import latest_arrival_status


def test_fractions_of_any_length_are_read(spark):
    times = ["2025-06-01T10:20:30.123456789+02:00", "2025-06-01T10:20:30.1Z", "2025-06-01T10:20:30"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(normalize_metric_time(F.col("t"))).collect()
    assert [r[0] for r in rows] == ["2025-06-01 10:20:30"] * 3


def test_without_a_readable_time_the_greatest_source_file_wins(spark):
    def doc(name, metadata):  # Made up for the test.
        body = {"file_path": "s3a://lake/x.json", "hours_since_update": 1.0, "is_delayed": False, "metadata": metadata}
        return f"metrics/data_arrival/{name}.json", "data_arrival", dt.datetime(2025, 6, 1), json.dumps(body)

    docs = spark.createDataFrame([doc("a", {"timestamp": "junk"}), doc("z", {})],
                                 "source_file string, metrics_type string, modified_at timestamp, body string")
    assert [r.source_file for r in latest_arrival_status(docs).collect()] == ["metrics/data_arrival/z.json"]
