import pytest

from meterhouse.llm import lookups
from meterhouse.session import get_plan_size_bytes
from meterhouse.sources.scratch import materialize
from tests.llm.corpora import to_multiset


def test_highly_compressed_large_table_is_not_broadcastable(spark):
    passages = materialize(
        spark.range(100_000).selectExpr("id", "repeat('a', 2000) AS passage")
    )
    assert get_plan_size_bytes(passages) < lookups.BROADCAST_BYTES
    assert not lookups.is_broadcastable(passages)
    assert lookups.is_broadcastable(materialize(passages.select("id")))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 200)
    facts_df = spark.range(100_000).toDF("key")
    int_keys_df = spark.range(0, 100_000, 100).selectExpr("int(id) AS key")
    candidates_df, unmatched_df = lookups.split_by_bloom_filter(
        facts_df, int_keys_df, "key"
    )
    assert (
        "hashpartitioning"
        not in candidates_df._jdf.queryExecution().executedPlan().toString()
    )
    assert candidates_df.filter("key % 100 = 0").count() == 1000
    assert candidates_df.count() < 2500
    assert candidates_df.count() + unmatched_df.count() == 100_000


@pytest.mark.parametrize("filter_words", [20, 1], ids=["crowded filter", "no filter"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_regular_join(spark, monkeypatch, how, filter_words):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookups, "FILTER_WORDS", filter_words)
    facts_df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 > 0 THEN id END AS key",
        "id % 50 AS own",
    )
    keys_df = spark.range(0, 2800, 7).union(spark.range(7, 8))
    lookup_df = materialize(keys_df.selectExpr("nullif(id, 0) AS key", "-id AS added"))
    expected = facts_df.join(lookup_df, "key", how)
    assert to_multiset(
        lookups.join_with_bloom_filter(facts_df, lookup_df, "key", how)
    ) == to_multiset(expected)


def test_bloom_filter_join_handles_empty_side(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    non_empty_df, empty_df = (materialize(spark.range(num_rows)) for num_rows in (3, 0))
    assert to_multiset(
        lookups.join_with_bloom_filter(non_empty_df, empty_df, "id", "left_anti")
    ) == to_multiset(non_empty_df)
    assert lookups.join_with_bloom_filter(empty_df, non_empty_df, "id").isEmpty()
