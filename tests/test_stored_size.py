"""Test that repeated values in a long-format table are dictionary-encoded on disk."""

from choicespark.sources.tables import store


def test_high_cardinality_school_names_are_dictionary_encoded(spark, tmp_path):
    df = spark.range(0, 600_000, numPartitions=1).selectExpr(
        "md5(string(pmod(hash(id), 60000))) AS schoolname"
    )
    stored_df = store(df, str(tmp_path), "long")
    checksum_exprs = ("count(*)", "sum(hash(schoolname))")
    assert (
        stored_df.selectExpr(*checksum_exprs).first()
        == df.selectExpr(*checksum_exprs).first()
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("long.parquet/*.parquet"))
        < 6 * 600_000
    )
