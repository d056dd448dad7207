"""Invented lines and message bodies that a careless parser breaks on or accepts."""

import pytest
from pyspark.sql import functions as F

from vitalspark.functions.jsonfields import double_text, text_fields
from vitalspark.functions.text import csv_fields


def test_long_quoted_csv_field(spark):
    line = '1,"' + 'a,""' * 250_000 + '",2'
    fields = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert fields == ["1", 'a,"' * 250_000, "2"]


@pytest.mark.parametrize("body", ['{"age":"57"}{"age":"58"}', '{"age":"57"} x}', "{'age':'57'}", '{"age":"57"},{"age":"58"}', "", "null", "5", '[{"age":"57"}]', '{"age":', None])
def test_not_exactly_one_object(spark, body):
    table = spark.createDataFrame([(body,)], "body string")
    got = table.select(text_fields(table.body, ["age"]).alias("x")).first().x
    assert (got.age, got._is_object) == (None, False)


def test_one_object(spark):
    table = spark.createDataFrame([(' {"age": "57", "note": "{}"} ',)], "body string")
    got = table.select(text_fields(table.body, ["age"]).alias("x")).first().x
    assert (got.age, got._is_object) == ("57", True)


@pytest.mark.parametrize("number", ["57", "1.30", "1E3", "-0.0", "0.0001", "12345678901234567890.5", "1e-7"])
def test_numbers_keep_their_text(spark, number):
    note = '"a\\": 5, [7]"' + " " * 3
    body = f'{{"note": {note}, "age":{number} ,"list": [1, {number}], "sex": "{number}" , "cp" : {number}}}'
    table = spark.createDataFrame([(body,)], "body string")
    got = table.select(text_fields(table.body, ["age", "sex", "cp", "note"]).alias("x")).first().x
    assert (got.age, got.sex, got.cp, got.note) == (number, number, number, 'a": 5, [7]')


@pytest.mark.parametrize("body", ['{"age": 01}', '{"age": 1.}', '{"age": .5}', '{"age": 1 2}', '{"age": --1}', '{"age": +1}', '{5: "a"}'])
def test_broken_numbers_stay_broken(spark, body):
    table = spark.createDataFrame([(body,)], "body string")
    assert not table.select(text_fields(table.body, ["age"]).alias("x")).first().x._is_object


def test_long_strings_before_a_number(spark):
    body = '{"note": "' + 'a\\"1' * 300_000 + '", "age": 1.50}'
    table = spark.createDataFrame([(body,)], "body string")
    assert table.select(text_fields(table.body, ["age"]).alias("x")).first().x.age == "1.50"


def test_doubles_as_plain_decimals(spark):
    values = {1.3: "1.3", 1.0: "1.0", 0.0001: "0.0001", 1e7: "10000000.0", -2.5e-9: "-0.0000000025", 1e25: "1.0E25", float("nan"): "NaN", 0.1 + 0.2: "0.30000000000000004"}
    table = spark.createDataFrame([(v,) for v in values], "v double").coalesce(1)
    assert [r[0] for r in table.select(double_text(F.col("v"))).collect()] == list(values.values())
