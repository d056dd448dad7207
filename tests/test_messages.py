import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import plain_decoding as ref
from vitalspark.operators import messages as MS


@pytest.fixture(scope="module")
def raw(sf01):
    return pq.read_table(f"{sf01}/heart_messages.parquet").to_pylist()


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def test_edge_messages(spark):
    # Made-up message bodies for the test.
    bodies = [b'{"age": 57, "oldpeak": "1.5"}', b'{"age": "57"}', b'{"age": " 57 "}', b'{"age": "1.5"}',
              b'{"age": "abc"}', b'{"age": ""}', b'{"AGE": "57"}', b"oops", b"{}", None, b'{"age": "5\xff7"}',
              b'{"oldpeak": "NaN"}', b'{"oldpeak": "-Infinity"}', b'{"age": "99999999999999999999"}', b'[1, 2]']
    df = spark.createDataFrame([(b, "t", 0, i) for i, b in enumerate(bodies)], "value binary, topic string, partition int, offset bigint")
    rows = MS.with_reasons(MS.decode(df)).orderBy("offset").collect()
    for b, r in zip(bodies, rows):
        fields = ref.fields_of(ref.text(b))
        for f in ref.FIELDS:
            want = None if fields is None else ref.typed(f, fields[f])
            assert _same(r[f], want), (b, f, r[f], want)
        assert list(r.reasons) == ref.reasons(fields), b
    assert rows[0].age == 57 and rows[1].age == 57 and rows[2].age == 57
    assert rows[3].age is None and rows[6].age is None and list(rows[7].reasons) == ["body"]


def test_encode_then_decode_round_trip(spark, sf01):
    records = spark.read.parquet(f"{sf01}/heart_records.parquet")
    encoded = MS.encode_records(records)
    as_messages = encoded.select("record_id", F.col("json").cast("binary").alias("value"))
    decoded = MS.decode(as_messages).select("record_id", *ref.FIELDS)
    left = records.select("record_id", *ref.FIELDS).exceptAll(decoded)
    assert left.count() == 0
    sample = encoded.filter(F.col("json") != "{}").first()
    assert all(isinstance(v, str) for v in json.loads(sample.json).values())
