from eventflow.operators import first_n


def test_first_n_nulls_first_code_point(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",), ("é",)], "id string")
    assert [r[0] for r in first_n(df, 4, ["id"]).collect()] == [None, "B", "a", "b"]
