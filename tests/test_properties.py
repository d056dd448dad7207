import csv
import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_decoding as ref
from vitalspark.functions.text import csv_fields
from vitalspark.operators import messages as MS
from vitalspark.operators import metrics as M

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

scores = st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 1.0, -1.0, 2.0])
labels = st.sampled_from([0, 1, 1, 0, None, 3])
predictions = st.sampled_from([0.0, 1.0, None, 2.0])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), scores, labels, predictions), min_size=1, max_size=60))
def test_auc_and_counts_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, score double, label bigint, prediction double")
    got = {r.g: r for r in M.evaluate(df, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        pos = [s for _, s, y, _ in mine if y == 1]
        neg = [s for _, s, y, _ in mine if y == 0]
        want = None
        if pos and neg:
            want = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
        assert (got[g].auc is None) == (want is None)
        if want is not None:
            assert abs(got[g].auc - want) < 1e-12
        valid = [r for r in mine if r[2] in (0, 1) and r[3] in (0.0, 1.0)]
        r = got[g]
        assert r.tp + r.fp + r.tn + r.fn == r.n == len(valid)


field_values = st.one_of(st.none(), st.integers(min_value=-5, max_value=600))
peaks = st.one_of(st.none(), st.just(float("nan")), st.integers(min_value=0, max_value=70).map(lambda t: t / 10))


@SETTINGS
@given(st.lists(st.tuples(*[peaks if f == "oldpeak" else field_values for f in ref.FIELDS]), min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, records):
    schema = ", ".join(f"{f} {'double' if f == 'oldpeak' else 'bigint'}" for f in ref.FIELDS)
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(records)], "record_id bigint, " + schema)
    encoded = MS.encode_records(df).select("record_id", F.col("json").cast("binary").alias("value"))
    back = {r.record_id: r for r in MS.decode(encoded).collect()}
    for i, rec in enumerate(records):
        for f, v in zip(ref.FIELDS, rec):
            got = back[i][f]
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(got)
            else:
                assert got == v


cells = st.text(alphabet=st.sampled_from(list('ab ,"1.')), max_size=6)


@SETTINGS
@given(st.lists(st.lists(cells, min_size=1, max_size=6), min_size=1, max_size=30))
def test_csv_fields_match_python_csv(spark, table):
    lines = []
    for fields in table:
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(fields)
        lines.append(out.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == next(csv.reader([line]))
