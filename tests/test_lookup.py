"""Tests that lookups return the same rows whether the attribute table is broadcast or shuffled with salted keys."""

import pytest
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from choicespark.frames import create_local_dataframe
from choicespark.operators.lookup import BROADCAST_BYTES_SETTING, Lookup
from choicespark.plans import geography, geography_sql, streams
from tests.support import (
    NO_BROADCAST_CONF,
    assert_tables_equal,
    configured,
    run_sql,
    shuffled,
    make_student,
    write_tables,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where key 1 and the null key each account for a third of the rows."""
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        "id", "array(1, NULL, id % 200)[id % 3] AS key"
    )


@pytest.fixture(scope="module")
def attributes(spark):
    rows = [(1, "a"), (1, "b"), (None, "none"), (5, None), (999, "unused")]
    return create_local_dataframe(spark, rows, "key BIGINT, note STRING")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"]
)
def test_lookup_matches_null_safe_join(spark, skewed, attributes, settings, how):
    expected_df = skewed.join(
        attributes.toDF("other", "note"), expr("key <=> other"), how
    ).drop("other")
    with configured(spark, settings):
        lookup = Lookup(attributes, "key")
        assert lookup.is_broadcast == (not settings)
        assert_tables_equal(lookup.attach(skewed, how), expected_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_broadcasting_only_hot_keys_matches_null_safe_join(
    spark, skewed, attributes, how
):
    rare_keys_df = spark.range(100, 150).selectExpr("id", "'rare'")
    weighted_df = attributes.union(rare_keys_df).withColumn(
        "uses", expr("if(key > 1, nullif(key % 5, 0), 1000)")
    )
    expected_df = skewed.join(
        weighted_df.toDF("other", "note", "uses"), expr("key <=> other"), how
    ).drop("other")
    with configured(spark, {**NO_BROADCAST_CONF, BROADCAST_BYTES_SETTING: 600}):
        joined_df = Lookup(weighted_df, "key", weight="uses").attach(skewed, how)
        assert_tables_equal(joined_df, expected_df)
        assert 0 < shuffled(joined_df) < 1100


def test_applications_to_popular_choices_skip_shuffle_when_lookup_exceeds_broadcast_limit(
    spark, tmp_path
):
    popular_choices = {slot: (slot, "Arts") for slot in range(1, 6)}
    students = [
        make_student(
            n, n, {**popular_choices, 6: (10 + n, "Arts")}, "H", rankplace=1 + n % 6
        )
        for n in range(600)
    ]
    schools = [(code, "School", code, "H", 0.5, float(code)) for code in (1, 15)]
    data_dir = write_tables(
        tmp_path, students=students, schools=schools, districts=[(1, "H", 0.0, 0.0)]
    )
    with configured(spark, {BROADCAST_BYTES_SETTING: 2000}):
        features_df = geography.application_features(spark, data_dir)
        assert_tables_equal(
            features_df, run_sql(data_dir, geography_sql.APPLICATION_FEATURES)
        )
        assert 0 < shuffled(features_df) < 2 * len(students)


def test_hot_keys_are_salted_across_partitions(spark, skewed, attributes):
    with configured(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": False}):
        joined_df = (
            Lookup(attributes, "key")
            .attach(skewed)
            .select("key", spark_partition_id().alias("task"))
        )
        partitions_per_key = dict(
            joined_df.groupBy("key").agg(count_distinct("task")).collect()
        )
    assert min(partitions_per_key[1], partitions_per_key[None]) >= 4
    assert partitions_per_key[5] == 1


def test_string_length_counts_toward_broadcast_limit(spark):
    with configured(spark, {BROADCAST_BYTES_SETTING: 1000}):
        assert Lookup(
            create_local_dataframe(spark, [(1, "short")], "key INT, note STRING"), "key"
        ).is_broadcast
        assert not Lookup(
            create_local_dataframe(spark, [(1, "long" * 500)], "key INT, note STRING"),
            "key",
        ).is_broadcast
