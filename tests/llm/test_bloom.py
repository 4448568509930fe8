import pytest

from choicespark.llm import bloom
from choicespark.llm.bloom import bloom_filter_rows


def make_hashed_keys(spark, count):
    return spark.range(count).selectExpr("id", "xxhash64(id) AS key")


@pytest.mark.parametrize(
    ("n_wanted", "most_others"), [(0, 0), (5_000, 2_000), (60_000, 40_000)]
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, n_wanted, most_others
):
    # Shrink the filter so that 5,000 keys give the same fill ratio as ten million at the production size.
    monkeypatch.setattr(bloom, "_BLOCK_BITS", 10)
    filtered = bloom_filter_rows(
        make_hashed_keys(spark, 100_000), make_hashed_keys(spark, n_wanted), "key"
    )
    assert filtered.columns == ["id", "key"]
    true_positives, false_positives = filtered.selectExpr(
        f"count_if(id < {n_wanted})", f"count_if(id >= {n_wanted})"
    ).first()
    assert true_positives == n_wanted
    assert false_positives <= most_others
