import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from eventflow.operators import conform, decode_delimited, decode_json, encode_json, encode_pair, payload_text

TEXT = StructType([StructField(n, StringType()) for n in ("id", "t")])


def _bin(spark, values):
    return spark.createDataFrame([(None if v is None else bytearray(v),) for v in values], "value binary")


def test_decode_json_edge_cases(spark):
    payloads = [
        b'{"id": "a", "t": "x"}',
        b"{'id': 'b', 't': 5}",
        b'{"ID": "c"}',
        b'{"id": "d"',
        b"",
        None,
        b"[]",
        b'{"id": [1, 2]}',
        b"{}",
        b"not json",
        b'{"id": "\xff\xfe"}',
        b'{"id": "e", "extra": {"x": 1}}',
        b'{"id": "f", "t": 1.7.1}',
        b'{"id": "g"}] junk',
        b'{"id": "h"}, {"id": "i"}',
        b'{"id": "j"} ',
    ]
    rows = decode_json(_bin(spark, payloads), TEXT, corrupt="bad").collect()
    got = [tuple(r) for r in rows]
    assert got == [
        ("a", "x", False),
        ("b", "5", False),
        (None, None, False),
        (None, None, True),
        (None, None, True),
        (None, None, True),
        (None, None, True),
        ("[1,2]", None, False),
        (None, None, False),
        (None, None, True),
        (None, None, True),
        ("e", None, False),
        (None, None, True),
        (None, None, True),
        (None, None, True),
        ("j", None, False),
    ]


def test_decode_json_integers(spark):
    schema = StructType([StructField("Id", StringType()), StructField("Age", IntegerType())])
    payloads = [b'{"Id": 7, "Age": 20}', b'{"Id": "a", "Age": "34"}', b'{"Id": "b", "Age": 16.5}',
                b'{"Id": "c", "Age": 99999999999}', b'{"Id": "d", "Age": -5}']
    got = [tuple(r) for r in decode_json(_bin(spark, payloads), schema).collect()]
    assert got == [("7", 20), ("a", None), ("b", None), ("c", None), ("d", -5)]


def test_payload_text(spark):
    got = [r[0] for r in payload_text(_bin(spark, [b" A\tb ", None, b"", b"\xc3"])).collect()]
    assert got == [" A\tb ", None, "", None]


def test_decode_delimited(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00,dog",), ("x",), ("",), ("a,b,c",)], "value string")
    got = [tuple(r) for r in decode_delimited(df, ["time", "word"]).collect()]
    assert got == [("2024-01-01 00:00:00", "dog"), ("x", None), ("", None), ("a", "b")]


def test_encode_json_is_compact_and_leaves_out_nulls(spark):
    df = spark.createDataFrame([("1", "Zoë", 30, None)], "Id string, Name string, Age int, Dept string")
    row = encode_json(df, "Id", ["Id", "Name", "Age", "Dept"]).first()
    assert row.key == "1"
    assert row.value == '{"Id":"1","Name":"Zoë","Age":30}'


def test_encode_pair(spark):
    df = spark.range(3).withColumnRenamed("id", "value")
    got = [tuple(r) for r in encode_pair(df, "value", df.value * 3).collect()]
    assert got == [("0", "0"), ("1", "3"), ("2", "6")]


def test_conform_refuses_missing_field(spark):
    df = spark.createDataFrame([("1", 5)], "id string, age int")
    target = StructType([StructField("ID", StringType()), StructField("age", IntegerType())])
    assert conform(df, target).columns == ["ID", "age"]
    with pytest.raises(ValueError):
        conform(df, target.add("year", IntegerType()))
