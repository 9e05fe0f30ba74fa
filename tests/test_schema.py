from newsmill.schema import conform_to_schema


def test_matches_columns_by_name_or_alias_case_insensitively(spark):
    schema = "`a.b` string, `Source-Name` string, ID string"
    df = spark.createDataFrame([("x", "Wire", "7")], schema)
    conformed = conform_to_schema(
        df, {"id": "bigint", "source_name": "string", "language": "string"}
    )
    expected = {"id": 7, "source_name": "Wire", "language": None, "a.b": "x"}
    assert conformed.first().asDict() == expected
    expected_dtypes = [
        ("id", "bigint"),
        ("source_name", "string"),
        ("language", "string"),
    ]
    assert conformed.dtypes[:3] == expected_dtypes


def test_coalesces_column_aliases_and_casts_invalid_values_to_null(spark):
    schema = "source_name string, source string, id string"
    df = spark.createDataFrame([(None, "Wire", "x")], schema)
    assert tuple(
        conform_to_schema(df, {"source_name": "string", "id": "bigint"}).first()
    ) == ("Wire", None)
