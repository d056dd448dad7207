import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from vitalspark.operators import lines as L
from vitalspark.sources import csv_files as C


@pytest.fixture(scope="module")
def upload_dir(sf001, tmp_path_factory):
    """The stored upload lines written back as plain files, one per uploaded file."""
    folder = tmp_path_factory.mktemp("uploads")
    by_file = {}
    for r in pq.read_table(f"{sf001}/record_lines.parquet").to_pylist():
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    for name, lines in by_file.items():
        text = "\n".join(lines[i] for i in sorted(lines)) + "\n"
        (folder / name).write_bytes(text.encode("utf-8"))
    return str(folder)


def base_name():
    return F.element_at(F.split("file_name", "/"), -1)


def test_files_of_one_name_in_two_folders_stay_apart(spark, tmp_path):
    for folder, text in (("x", "a,b\n1,2\n3,4\n"), ("y", "b,a\n5,6\n")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "one.csv").write_text(text)
    lines = C.read_lines(spark, f"{tmp_path}/*")
    assert sorted((r.file_name.split("/")[-2], r.line_no, r.line) for r in lines.collect()) == [
        ("x", 1, "a,b"), ("x", 2, "1,2"), ("x", 3, "3,4"), ("y", 1, "b,a"), ("y", 2, "5,6")]
    fields = C.read_csv_strings(spark, f"{tmp_path}/*").where("field_name = 'a'")
    assert sorted(r.field_value for r in fields.collect()) == ["1", "3", "6"]


def test_read_lines_round_trip(spark, sf001, upload_dir):
    got = C.read_lines(spark, upload_dir).withColumn("file_name", base_name())
    want = spark.read.parquet(f"{sf001}/record_lines.parquet")
    assert rows_of(got) == rows_of(want)


def test_read_lines_numbers_lines_across_splits(spark, tmp_path):
    path = tmp_path / "big.csv"
    path.write_text("".join(f"{i},x\n" for i in range(1, 20001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        got = C.read_lines(spark, str(tmp_path))
        assert got.rdd.getNumPartitions() >= 1
        bad = got.filter(F.split("line", ",")[0].cast("bigint") != F.col("line_no")).count()
        assert bad == 0 and got.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_read_records_csv_binds_by_position(spark, tmp_path):
    # A made-up upload for the test: one good line and one broken on purpose.
    header = "age,sex,cp,trtbps,chol,fbs,restecg,thalachh,exng,oldpeak,slp,caa,thall,output"
    (tmp_path / "a.csv").write_text(header + "\n57,1,2,130,250,0,1,150,0,1.5,1,0,2,1\nabc,1\n")
    rows = C.read_records_csv(spark, str(tmp_path)).orderBy(F.col("age").desc_nulls_last()).collect()
    assert rows[0].age == 57 and rows[0].oldpeak == 1.5
    assert rows[1].age is None and rows[1].sex == 1 and rows[1].output is None


def test_read_records_csv_rejects_reordered_header(spark, tmp_path):
    # A made-up upload for the test whose header swaps two names.
    header = "sex,age,cp,trtbps,chol,fbs,restecg,thalachh,exng,oldpeak,slp,caa,thall,output"
    (tmp_path / "b.csv").write_text(header + "\n1,57,2,130,250,0,1,150,0,1.5,1,0,2,1\n")
    with pytest.raises(Exception):
        C.read_records_csv(spark, str(tmp_path)).collect()


def test_lines_from_files_feed_header_check(spark, upload_dir, sf001):
    from_files = L.check_headers(L.clean(C.read_lines(spark, upload_dir).withColumn("file_name", base_name())))
    from_table = L.check_headers(L.clean(spark.read.parquet(f"{sf001}/record_lines.parquet")))
    assert rows_of(from_files) == rows_of(from_table)


def test_read_records_csv_drops_extra_fields(spark, tmp_path):
    # A made-up upload for the test with one field too many.
    header = "age,sex,cp,trtbps,chol,fbs,restecg,thalachh,exng,oldpeak,slp,caa,thall,output"
    (tmp_path / "c.csv").write_text(header + "\n57,1,2,130,250,0,1,150,0,1.5,1,0,2,1,99\n")
    row = C.read_records_csv(spark, str(tmp_path)).first()
    assert row.age == 57 and row.output == 1
