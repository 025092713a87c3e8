"""Test joins, validation, constraints and ordering on small inputs with nulls, ties and skew."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from meterhouse.operators import constraints, joins, keyed, ordering
from meterhouse.operators.keyed import (
    max_row_per_key,
    min_row_per_key,
    upsert,
    with_merge_action,
)
from meterhouse.operators.ordering import (
    slice_by_range,
    with_running_totals,
    with_sequential_ids,
)
from meterhouse.operators.profiling import profile_columns
from meterhouse.operators.series import top_k
from meterhouse.operators.validation import (
    ValidationRule,
    filter_valid,
    count_violation_combinations,
    classify,
    filter_rejected,
)
from meterhouse.session import get_plan_size_bytes
from tests.samples import (
    NAN,
    create_df,
    collect_rows,
    collect_sorted_rows,
    collect_column,
)


@pytest.fixture
def facts(spark):
    return create_df(
        spark, zip([1, 1, 2, None], "abcd"), "k int, v string"
    ).repartition(3)


@pytest.mark.usefixtures("either_join")
def test_duplicate_and_null_dimension_keys_do_not_fan_out(spark, facts):
    dim_df = create_df(spark, zip([1, 1, None, 3]), "id int")
    flagged_df = joins.with_match_flag(facts, "k", dim_df, "id", "known")
    assert collect_sorted_rows(flagged_df, "v", "known") == list(
        zip("abcd", [True, True, False, False])
    )
    assert collect_sorted_rows(joins.filter_by_dimension(facts, "k", dim_df, "id")) == [
        (1, "a"),
        (1, "b"),
    ]


@pytest.mark.usefixtures("either_join")
def test_lookup_and_anti_join_keep_unmatched_facts(spark, facts):
    dim_df = create_df(spark, [(1, "one")], "k int, name string")
    enriched_df = joins.lookup(facts, "k", dim_df, "k", prefix="from_")
    assert collect_sorted_rows(enriched_df, "v", "from_name") == list(
        zip("abcd", ["one", "one", None, None])
    )
    unmatched_df = joins.skew_safe_join(facts, dim_df, ["k"], "left_anti")
    assert collect_sorted_rows(unmatched_df, "v") == [("c",), ("d",)]


def test_salted_join_spreads_hot_key_across_partitions(spark, uncoalesced):
    facts_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    dim_df = spark.range(3000).selectExpr("id AS k", "2 * id AS v")
    joined_df = joins.salted_join(
        facts_df, dim_df, ["k"], facts_df.groupBy("k").count()
    )
    actual = collect_sorted_rows(joined_df, "id", "v", F.spark_partition_id())
    assert [row[:2] for row in actual] == [
        (n, 2 * n if n % 3 else 0) for n in range(3000)
    ]
    assert len({partition_id for _, value, partition_id in actual if value == 0}) > 2


def test_salted_join_spreads_null_keys_across_partitions(spark, uncoalesced):
    # A null in either column gives the same hash; the collision must not duplicate rows.
    facts_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, 1) AS a", "if(id % 3 = 1, NULL, 1) AS b"
    )
    dim_df = create_df(spark, [(1, 1, "x"), (None, 1, "y")], "a int, b int, v string")
    joined_df = joins.salted_join(facts_df, dim_df, ["a", "b"], how="left")
    actual = collect_sorted_rows(joined_df, "id", "v", F.spark_partition_id())
    assert [row[:2] for row in actual] == [
        (n, "x" if n % 3 == 2 else None) for n in range(3000)
    ]
    assert len({partition_id for n, _, partition_id in actual if n % 3 == 0}) > 2


def test_skew_safe_join_replicates_only_hot_keys_when_too_large_to_broadcast(
    spark, monkeypatch
):
    dim_row_counts, original_join = [], joins._join

    def join_spy(facts, table, *args):
        dim_row_counts.append(table.count())
        return original_join(facts, table, *args)

    monkeypatch.setattr(joins, "_join", join_spy)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    facts_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    int_key_dim_df = spark.range(3000).selectExpr("int(id) AS k", "2 * id AS v")
    actual = collect_sorted_rows(
        joins.skew_safe_join(facts_df, int_key_dim_df, ["k"]), "id", "v"
    )
    assert actual == [(n, 2 * n if n % 3 else 0) for n in range(3000)]
    # The hot key has 1/3 of the rows: with 8 tasks, that is 6 salt buckets of half a task each.
    assert dim_row_counts == [2999 + 6]


def test_skew_safe_join_measures_and_broadcasts_small_aggregate_of_large_input(
    spark, facts
):
    summary_df = spark.range(10**7).groupBy(F.expr("int(id % 2) AS k")).count()
    assert not joins.can_broadcast(summary_df)
    joined_df = joins.skew_safe_join(facts, summary_df, ["k"])
    assert "_salt" not in joined_df._jdf.queryExecution().analyzed().toString()
    assert collect_sorted_rows(joined_df) == [(1, "a", 5 * 10**6), (1, "b", 5 * 10**6)]


def test_can_broadcast_accepts_only_small_dataframes(spark):
    assert joins.can_broadcast(spark.range(1000))
    assert not joins.can_broadcast(spark.range(10**9))


def test_can_broadcast_uses_uncompressed_size(spark, tmp_path):
    path = str(tmp_path / "notes")
    spark.range(100_000).selectExpr("id", "repeat('a', 2000) AS note").write.parquet(
        path
    )
    notes_df = spark.read.parquet(path)
    assert get_plan_size_bytes(notes_df) < joins.BROADCAST_BYTES
    assert not joins.can_broadcast(notes_df)
    assert joins.can_broadcast(notes_df.filter("id < 1000"))
    assert joins.can_broadcast(notes_df.filter("id < 0"))


def test_size_estimate_includes_string_binary_and_nested_values(spark):
    rows = [(1, "éa", b"\xff\x00", [7]), (None, None, None, None)]
    size_bytes = joins.estimate_size_bytes(
        spark.createDataFrame(rows, "n int, s string, b binary, a array<int>")
    )
    assert size_bytes == 2 * 5 * 8 + 3 + 2 + len("[7]")


@pytest.mark.parametrize("longest", [100, 1])
def test_filter_by_values_matches_nulls_with_literal_filter_or_join(
    spark, facts, monkeypatch, longest
):
    monkeypatch.setattr(joins, "LITERAL_VALUES", longest)
    values_df = create_df(spark, zip([2, 2, None]), "k int")
    assert collect_sorted_rows(
        joins.filter_by_values(facts, "k", values_df), "k", "v"
    ) == [(None, "d"), (2, "c")]
    assert joins.filter_by_values(facts, "k", values_df.limit(0)).isEmpty()


def test_filter_by_values_matches_extreme_dates(spark):
    df = create_df(
        spark, zip([date(1, 1, 2), date(1582, 10, 10), date(9999, 12, 31)]), "day date"
    )
    assert collect_sorted_rows(
        joins.filter_by_values(df, "day", df)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(("most_hashes", "left"), [(100, 3), (0, 4)])
def test_existing_keys_match_on_nulls_and_signed_zeros(
    spark, monkeypatch, most_hashes, left
):
    monkeypatch.setattr(joins, "BROADCAST_HASHES", most_hashes)
    incoming_df = create_df(
        spark, [(None, 0.0), (1, None), (1, 1.0)], "a int, b double"
    )
    existing_df = create_df(
        spark,
        [(None, -0.0), (1, None), (1, None), (1, 5.0), (2, 1.0)],
        incoming_df.schema,
    )
    candidates_df = joins.prune_to_candidate_matches(
        existing_df, incoming_df, ["a", "b"], "a"
    )
    assert candidates_df.count() == left
    assert collect_rows(
        joins.null_safe_anti_join(incoming_df, candidates_df, ["a", "b"])
    ) == [(1, 1.0)]


def test_deduplication_keeps_one_whole_row_per_key(spark):
    records = [(1, "b", 1), (1, None, 9), (1, "b", 2), (None, "x", 0)]
    df = create_df(spark, records, "k int, a string, b int")
    assert collect_sorted_rows(min_row_per_key(df, ["k"])) == [
        (None, "x", 0),
        (1, None, 9),
    ]
    assert collect_sorted_rows(min_row_per_key(df, ["k"], ["b"])) == [
        (None, "x", 0),
        (1, "b", 1),
    ]
    assert collect_sorted_rows(max_row_per_key(df, ["k"])) == [
        (None, "x", 0),
        (1, "b", 2),
    ]


def test_upsert_overwrites_with_nulls_and_reports_merge_actions(spark):
    before_df = create_df(spark, [(1, "a"), (2, "b"), (3, None)], "k int, v string")
    after_df = upsert(
        before_df,
        create_df(spark, [(2, None), (3, None), (4, "d")], "k int, v string"),
        ["k"],
    )
    assert collect_sorted_rows(with_merge_action(after_df, before_df, "k")) == [
        (1, "a", "unchanged"),
        (2, None, "updated"),
        (3, None, "unchanged"),
        (4, "d", "inserted"),
    ]


def test_classify_labels_rows_with_first_violated_rule(spark):
    df = create_df(spark, zip([-3, -2, 1, 2, None]), "x int")
    rules = [
        ValidationRule("negative", F.col("x") < 0),
        ValidationRule("odd", "x % 2 != 0"),
    ]
    classified_df = classify(df, rules)
    assert collect_sorted_rows(filter_valid(classified_df)) == [(None,), (2,)]
    assert collect_sorted_rows(filter_rejected(classified_df)) == [
        (-3, "negative"),
        (-2, "negative"),
        (1, "odd"),
    ]
    assert collect_sorted_rows(count_violation_combinations(df, rules)) == [
        (["negative"], 1),
        (["negative", "odd"], 1),
        (["odd"], 1),
    ]


def test_counts_violations_for_each_constraint_type(spark):
    records = [(1, 7, "ééé"), (1, 8, "four"), (1, None, None)]
    records += [(65, 7, ""), (-63, 7, ""), (None, 7, "")]
    df = create_df(spark, records, "id long, parent int, text string")
    checks = [
        *constraints.primary_key("id"),
        constraints.UniqueSerial("id_serial", "id"),
        constraints.ForeignKey("parent_known", "parent", "key"),
        constraints.max_length("text", 3),
        constraints.not_negative("id"),
    ]
    parent_df = create_df(spark, zip([7, 7, None]), "key int")
    report_df = constraints.count_violations(df, checks, parent_df)
    expected = {"id_serial": 2} | {
        check.name: 1 for check in checks if check.name != "id_serial"
    }
    assert collect_sorted_rows(report_df) == sorted(
        (name, 6, count) for name, count in expected.items()
    )
    empty_input_report_df = constraints.count_violations(df.limit(0), checks, parent_df)
    assert collect_sorted_rows(empty_input_report_df) == sorted(
        (name, 0, 0) for name in expected
    )


def test_with_defaults_fills_only_missing_columns(spark):
    df = create_df(spark, [(None,)], "a int")
    assert collect_rows(constraints.with_defaults(df, {"a": "1", "b": "2"})) == [
        (None, 2)
    ]


def test_top_k_breaks_ties_with_nulls_last(spark):
    df = create_df(
        spark, [(None, 5), ("b", 5), ("a", 5), ("z", 6)], "name string, n int"
    )
    assert collect_rows(top_k(df, "n", 3, ["name"]), "name") == [("z",), ("a",), ("b",)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequential_ids_follow_sort_order_regardless_of_partitioning(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(ordering, "_LEAST_TASK_BYTES", 1)
    values = [None] * 5 + [3] * 200 + random.Random(1).choices(range(50), k=400)
    df = create_df(spark, zip(values), "x int").repartition(partitions)
    sorted_values = sorted(values, key=lambda x: -1 if x is None else x)
    assert collect_sorted_rows(with_sequential_ids(df, "n", ["x"], start=10)) == list(
        enumerate(sorted_values, 10)
    )


def test_unordered_sequential_ids_have_no_gaps(spark):
    sparse_df = spark.range(0, 1000, numPartitions=9).filter(
        "id % 7 = 0 AND abs(id - 350) > 150"
    )
    row_numbers, ids = zip(*collect_sorted_rows(with_sequential_ids(sparse_df, "n")))
    assert list(row_numbers) == list(range(1, sparse_df.count() + 1))
    assert len(set(ids)) == len(ids)
    assert with_sequential_ids(sparse_df.limit(0), "n", ["id"]).isEmpty()


def test_scan_row_numbers_are_contiguous_and_deterministic(spark, tmp_path):
    spark.range(0, 1000, numPartitions=9).write.parquet(str(tmp_path / "rows"))
    sparse_df = spark.read.parquet(str(tmp_path / "rows")).filter(
        "id % 7 = 0 AND abs(id - 350) > 150"
    )
    first_run, second_run = (
        collect_sorted_rows(ordering.with_scan_row_numbers(sparse_df, "n", start=5))
        for _ in range(2)
    )
    assert first_run == second_run
    assert [row_number for row_number, _ in first_run] == list(
        range(5, sparse_df.count() + 5)
    )


def test_sequential_ids_spread_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 400_000, numPartitions=8).select(F.lit(1).alias("x"))
    assert len(with_sequential_ids(duplicates_df, "n", ["x"]).inputFiles()) >= 4


@pytest.mark.parametrize("task_bytes", [1, 10**6])
def test_running_totals_accumulate_across_slices_and_include_ties(
    spark, uncoalesced, monkeypatch, task_bytes
):
    monkeypatch.setattr(ordering, "_LEAST_TASK_BYTES", task_bytes)
    rng = random.Random(2)
    groups = ["hot"] * 5 + ["rare", None]
    records = [
        (rng.choice(groups), rng.randrange(60), rng.randint(-5, 9)) for _ in range(300)
    ]
    sliced_df = slice_by_range(
        create_df(spark, records, "g string, t int, x long"), ["t"]
    )
    totals_df = with_running_totals(
        sliced_df, "x", ["t"], {"overall": [], "own": ["g"]}
    )
    expected = [
        (
            *record,
            sum(x for _, t, x in records if t <= record[1]),
            sum(x for g, t, x in records if t <= record[1] and g == record[0]),
        )
        for record in records
    ]
    assert sliced_df.select("_slice").distinct().count() > 4
    assert sorted(collect_rows(totals_df), key=repr) == sorted(expected, key=repr)


def test_running_totals_spread_skewed_sort_key_across_partitions_and_include_ties(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "_LEAST_TASK_BYTES", 1)
    df = spark.range(0, 600, numPartitions=6).selectExpr(
        "id % 3 AS g", "if(id % 2 = 0, 40, id * 7 % 100) AS t", "id % 11 - 3 AS x"
    )
    sliced_df = ordering.slice_at_quantiles(df, "t")
    totals_df = with_running_totals(
        sliced_df, "x", ["t"], {"overall": [], "own": ["g"]}
    )
    records = collect_rows(df)
    actual = collect_sorted_rows(totals_df, "*", F.spark_partition_id())
    assert [row[:5] for row in actual] == sorted(
        (
            *record,
            sum(x for _, t, x in records if t <= record[1]),
            sum(x for g, t, x in records if t <= record[1] and g == record[0]),
        )
        for record in records
    )
    assert len({row[5] for row in actual if row[1] == 40}) >= 3


def test_profile_handles_all_null_columns_and_empty_tables(spark):
    records = [(0.0, None, "a"), (-0.0, None, "A"), (-2.0, None, None)]
    df = create_df(spark, records, "x double, y int, s string")
    assert collect_sorted_rows(profile_columns(df).drop("min_time", "max_time")) == [
        ("s", 1, 2, None, None, None),
        ("x", 0, 2, 1, -2.0, 0.0),
        ("y", 3, 0, 0, None, None),
    ]
    empty_input_profile_df = profile_columns(df.limit(0))
    assert (
        collect_rows(empty_input_profile_df, "missing_count", "distinct_count")
        == [(0, 0)] * 3
    )


def test_diff_row_counts_includes_duplicates_and_compares_all_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "COMPARED_ROWS", 2)
    common_rows = [(None, None), (1, NAN), (2, 2.0)]
    schema = "k int, v double"
    before_df = create_df(
        spark, [*common_rows, (2, 2.0), (2, 2.0), (3, 3.0), (4, 0.0)], schema
    )
    after_df = create_df(spark, [*common_rows, (3, None), (4, -0.0)], schema)
    diff_df = keyed.diff_row_counts(after_df, before_df)
    assert collect_sorted_rows(diff_df) == [(2, 2.0, -2), (3, None, 1), (3, 3.0, -1)]


@pytest.mark.parametrize("size", [2_000, 20_000])
def test_diff_row_counts_bounds_partition_size_as_input_grows(spark, monkeypatch, size):
    monkeypatch.setattr(keyed, "COMPARED_ROWS", 1_000)
    diff_df = keyed.diff_row_counts(spark.range(size), spark.range(size, 2 * size))
    partition_counts_df = (
        diff_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    counts = collect_column(partition_counts_df, "count")
    assert sum(counts) == 2 * size
    assert max(counts) < 1_150
