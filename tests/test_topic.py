from pyspark.sql import functions as F
from vitalspark.plans import training as T
from vitalspark.sources.topic import  utc


def test_times_of_a_topic_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # the second of two hours that clocks in Berlin show alike
        moment = spark.sql("SELECT timestamp_micros(1761440400123456) AS t").select(utc(F.col("t")).cast("string"))
        assert moment.first()[0] == "2025-10-26 01:00:00.123456"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
