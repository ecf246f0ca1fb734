from datetime import datetime

from pyspark.sql import functions as F

from eventflow.functions import field_at, parse_time, utf8_text


def test_parse_time_is_strict(spark):
    cases = {
        "2024-03-01 10:00:00": datetime(2024, 3, 1, 10),
        "2024-03-01 10:00:00.5": datetime(2024, 3, 1, 10, 0, 0, 500000),
        "2024-03-01 10:00:00.123456": datetime(2024, 3, 1, 10, 0, 0, 123456),
        "2024/03/05 10:00:00": None,
        "05-03-2024 10:00:00": None,
        "2024-03-05 24:00:00": None,
        "2024-02-30 10:00:00": None,
        "1709632800": None,
        "yesterday": None,
        "": None,
        " 2024-03-01 10:00:00": None,
        "2024-03-01T10:00:00": None,
        "2024-03-01 10:00": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = dict(df.select("t", parse_time("t").alias("ts")).collect())
    assert got == cases


def test_utf8_text(spark):
    df = spark.createDataFrame(
        [(bytearray(b"\xff\xfeabc"),), (bytearray("é".encode()),), (None,), (bytearray(b""),)], "b binary"
    )
    assert [r[0] for r in df.select(utf8_text("b")).collect()] == [None, "é", None, ""]


def test_field_at(spark):
    df = spark.createDataFrame([("a,b,c",), ("a",), ("",), (" a , b",), (None,)], "v string")
    got = [tuple(r) for r in df.select(field_at("v", 0), field_at("v", 1)).collect()]
    assert got == [("a", "b"), ("a", None), ("", None), (" a ", " b"), (None, None)]


def test_field_at_literal_separator(spark):
    df = spark.createDataFrame([("a|b",)], "v string")
    assert df.select(field_at("v", 1, "|")).first()[0] == "b"
    assert df.select(F.lit(1)).count() == 1
