"""Scalability tests that check skew handling, shuffles and query plans on small datasets."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    input_file_name,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.building import to_arrow_table, listing, row, update, values, write_inputs
from tests.comparing import assert_same_rows, connect
from townmark.jobs import JOBS
from townmark.model import IntegrityError
from townmark.operators import changes, sizing, stamping
from townmark.operators.joins import flag_ids, join_many_to_many, join_many_to_one
from townmark.operators.ordering import with_row_number, with_running_total
from townmark.operators.pruning import build_id_pruning_filter
from townmark.operators.sizing import BUDGET_SETTING
from townmark.plans.workspace import Workspace
from townmark.sources.tables import VersionedTable


@pytest.fixture
def fixed_partitions(settings):
    settings("spark.sql.adaptive.enabled", "false")


@pytest.fixture
def tight_budget(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    settings(BUDGET_SETTING, "24k")


def skewed(spark):
    """Return a fact table (1/3 hot key, 1/3 null keys) and a dimension covering some keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, 0).when(bucket == 1, col("id"))
    fact_df = spark.range(0, 24_000, 1, 32).select(
        lit("same").alias("payload"), key.alias("key")
    )
    return fact_df, spark.range(0, 24_000, 2).select(
        col("id").alias("key"), col("id") + 1
    )


def max_partition_rows(df) -> int:
    return max(values(df.groupBy(spark_partition_id()).count(), "count"))


def count_shuffled_rows(df, column: str) -> int:
    """Count the rows written by shuffles that include ``column``. Requires ``fixed_partitions``."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, plan_of, how):
    fact_df, dim_df = skewed(spark)
    salted_df = join_many_to_one(fact_df, dim_df, ["key"], how)
    assert "salt" in plan_of(salted_df)
    assert_same_rows(salted_df, fact_df.join(dim_df, ["key"], how))


def test_salted_join_distributes_duplicate_rows_and_null_keys(
    spark, as_if_large, fixed_partitions
):
    fact_df, dim_df = skewed(spark)
    assert max_partition_rows(fact_df.join(dim_df, ["key"], "left")) > 8000
    assert max_partition_rows(join_many_to_one(fact_df, dim_df, ["key"])) < 5000


@pytest.mark.parametrize(("hot_left", "hot_right"), [(9000, 1), (1, 9000), (100, 90)])
def test_many_to_many_join_handles_skew_on_either_side(
    spark, as_if_large, fixed_partitions, hot_left, hot_right
):
    def build_join_side(name: str, hot_key_rows: int):
        key = greatest("id", lit(0)).alias("key")
        return spark.range(1 - hot_key_rows, 200, 1, 1).select(
            key, col("id").alias(name)
        )

    left_df = build_join_side("left", hot_left)
    right_df = build_join_side("right", hot_right)
    joined_df = join_many_to_many(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_rows(joined_df) < 3000


def test_dimension_is_broadcast_only_when_known_to_be_small(
    spark, as_if_large, settings, plan_of
):
    settings("spark.sql.autoBroadcastJoinThreshold", "20k")
    settings(BUDGET_SETTING, "20k")
    fact_df, dim_df = skewed(spark)
    assert "ShuffledHashJoin" in plan_of(join_many_to_one(fact_df, dim_df, ["key"]))
    small_dim_df = dim_df.filter("key < 9")
    plan = plan_of(join_many_to_one(fact_df, small_dim_df, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_listings_are_not_shuffled_when_keys_fit_broadcast_budget(
    spark, tangled_dir, settings, plan_of
):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    workspace = Workspace(spark, tangled_dir)
    plan = plan_of(stamping.enrich_listings(workspace.listings(), workspace.keys()))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_only_in_scope_listings_are_shuffled_when_over_broadcast_budget(
    spark, tangled_dir, as_if_large, plan_of
):
    workspace = Workspace(spark, tangled_dir)
    plan = plan_of(stamping.enrich_listings(workspace.listings(), workspace.keys()))
    tree, *nodes = plan.split("\n\n")
    shuffled, unshuffled = (node for node in nodes if "listings.parquet" in node)
    assert (
        "EqualTo(propertytype,Residential)" in shuffled
        and "PushedFilters" not in unshuffled
    )
    last_branch = tree[tree.rindex("\n   +- ") :]
    assert "Union" in tree.splitlines()[2] and "Exchange" not in last_branch


def test_listings_with_frequent_keys_are_not_shuffled_when_over_broadcast_budget(
    spark, inputs, tight_budget, fixed_partitions
):
    rare = [listing(n, "Abel", county=n) for n in range(400)]
    common = [listing(n, "Abel", county=n % 20) for n in range(400, 2400)]
    unknown = [
        listing(n, "Elm", state="AA" if n % 2 else None) for n in range(2400, 3000)
    ]
    deleted = [listing(n, "Abel", county=n, isdeleted=True) for n in range(3000, 3600)]
    lookup = [row("ABEL", f"{n:04d}", county=n) for n in range(400)]
    workspace = Workspace(
        spark, inputs(place_lookup=lookup, listings=rare + common + unknown + deleted)
    )
    enriched_df = stamping.enrich_listings(workspace.listings(), workspace.keys())
    assert values(enriched_df, "listingid", "status", "citycode") == [
        *((n, "coded", f"{n:04d}") for n in range(400)),
        *((n, "coded", f"{n % 20:04d}") for n in range(400, 2400)),
        *((n, "gap", None) for n in range(2400, 3000)),
        *((n, "out_of_scope", None) for n in range(3000, 3600)),
    ]
    assert 250 < count_shuffled_rows(enriched_df, "listingid") < 380


def test_large_upsert_does_not_shuffle_existing_listings(
    spark, tight_budget, fixed_partitions
):
    existing_df = spark.range(6000).select(xxhash64("id").alias("listingid"), "id")
    updates_df = existing_df.filter("id % 4 = 0").withColumn("action", lit("updated"))
    merged_df = changes.upsert(existing_df, updates_df)
    expected = [(n, "kept" if n % 4 else "updated") for n in range(6000)]
    assert values(merged_df, "id", "action") == expected
    assert count_shuffled_rows(merged_df, "id") == 0


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_id_list_filter_matches_plain_join(spark, tight_budget, plan_of, how):
    df, _ = skewed(spark)
    ids = [None, -(2**63), 2**63 - 1, *range(0, 2000, 2)] * 2
    ids_df = spark.createDataFrame([(n,) for n in ids], "key long")
    actual = join_many_to_one(df, ids_df, ["key"], how)
    expected = df.join(ids_df, ["key"], how)
    assert "salt" not in plan_of(actual) and actual.columns == expected.columns
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("count", "shuffled"), [(20, 0), (1000, 0), (5000, 6000)])
def test_flag_ids_avoids_shuffle_when_ids_fit_broadcast_budget(
    spark, tight_budget, fixed_partitions, count, shuffled
):
    df = spark.range(6000).select(nullif("id", lit(1)).alias("key"), "id")
    flagged_df = flag_ids(df, df.filter(col("id") < count).select("key"), "found")
    assert values(flagged_df, "id", "found") == [
        (n, n < count and n != 1) for n in range(6000)
    ]
    assert count_shuffled_rows(flagged_df, "id") == shuffled


def test_initial_merge_scans_base_and_lookup_once(spark, inputs, scans):
    folder = inputs(
        place_lookup=[row("ABEL", "0001")],
        listings=[listing(n, "Abel", modifiedat=None) for n in range(8)],
        listing_updates=[update(1, 1, "Elm", at=1), update(2, 8, None, at=1)] * 2,
    )
    merged_df = JOBS["merge_listing_updates"](spark, folder)
    assert sum("/stamped_listings/" in path for path in scans) == 1
    assert sum("place_lookup" in path for path in scans) == 1
    assert values(
        merged_df.filter("action <> 'kept'"), "listingid", "status", "action"
    ) == [
        (1, "gap", "updated"),
        (8, "out_of_scope", "inserted"),
    ]


@pytest.mark.parametrize(
    ("stored", "updated", "twice"),
    [
        ([1, 2, 2], 1, 2),
        ([1, 1, 2], 1, 1),
        ([1, None, None], 1, None),
        ([1, None], None, None),
    ],
)
def test_initial_merge_rejects_duplicate_listing_ids(
    spark, inputs, stored, updated, twice
):
    folder = inputs(
        listings=[listing(listing_id, "Abel") for listing_id in stored],
        listing_updates=[update(1, updated, "Elm", at=1)],
    )
    with pytest.raises(
        IntegrityError, match=f"listing {twice} is in the serving table twice"
    ):
        JOBS["merge_listing_updates"](spark, folder)


def test_serving_table_sort_uses_small_input_splits(spark, inputs, monkeypatch):
    split_sizes = []
    stage = VersionedTable.stage
    original = spark._jconf.filesMaxPartitionBytes()

    def stage_spy(table, *args, **kwargs):
        split_sizes.append(spark._jconf.filesMaxPartitionBytes())
        return stage(table, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "stage", stage_spy)
    Workspace(spark, inputs(listings=[listing(1, "Abel")])).serving.build()
    assert (
        split_sizes == [24 << 20] and spark._jconf.filesMaxPartitionBytes() == original
    )


def test_sorts_one_file_per_task_when_file_fills_task_memory(
    spark, tmp_path, monkeypatch
):
    num_files = 3 * spark.sparkContext.defaultParallelism
    (tmp_path / "listings.parquet").mkdir()
    for i in range(num_files):
        arrow_table = to_arrow_table(
            "listings", [listing(50 * i + n, "Abel") for n in range(50)]
        )
        pq.write_table(arrow_table, tmp_path / "listings.parquet" / f"{i}.parquet")
    monkeypatch.setattr(sizing, "TASK_BYTES", 10_000)
    serving = Workspace(
        spark, write_inputs(tmp_path, place_lookup=[row("ABEL", "0001")])
    ).serving
    serving.build()
    assert (
        values(serving.read().groupBy(input_file_name()).count(), "count")
        == [50] * num_files
    )


def test_dashboard_shuffle_partitions_scale_with_listings(spark, inputs, monkeypatch):
    partition_counts = {}
    stage = VersionedTable.stage
    original_conf = dict(spark.conf.getAll)

    def stage_spy(table, *args, **kwargs):
        partition_counts[Path(table.path).name] = spark._jconf.numShufflePartitions()
        return stage(table, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "stage", stage_spy)
    monkeypatch.setattr(sizing, "TASK_BYTES", 2000)
    priced = [listing(n, "Abel", listprice=n + 1) for n in range(200)]
    edge_cases = [
        listing(200, None),
        listing(201, "Abel", state=None),
        listing(202, "Abel"),
    ]
    folder = inputs(
        place_lookup=[row("ABEL", "0001")] * 2,
        listings=priced + edge_cases,
        listing_updates=[update(1, 203, "Abel", at=1, listdate=None)] * 2,
    )
    metrics_df = JOBS["refresh_dashboard"](spark, folder)
    assert values(metrics_df) == [("AA", "0001", "Abel, AA", 202, 1, 1, 200, 100.5)]
    for table in ("stamped_listings", "place_market_summary", "place_figures"):
        assert partition_counts[table] > sizing.get_shuffle_partitions(metrics_df)
    assert spark.conf.getAll == original_conf


def test_dashboard_includes_places_when_listings_are_empty(spark, inputs):
    metrics_df = JOBS["refresh_dashboard"](
        spark, inputs(place_lookup=[row("ABEL", "0001")])
    )
    assert values(metrics_df) == [("AA", "0001", "Abel, AA", 0, 0, 0, 0, None)]


@pytest.mark.parametrize(
    "ids", [[], [5], [-(2**63), 0, 2**63 - 1], list(range(0, 90_000, 450))]
)
def test_id_pruning_filter_keeps_batch_ids_and_prunes_others(spark, ids):
    batch_df = spark.createDataFrame([(n,) for n in [*ids, None]], "id long")
    pruning_filter = build_id_pruning_filter(batch_df, "id")
    assert values(batch_df.filter(pruning_filter), "id") == ids
    assert spark.range(100_000).filter(pruning_filter).count() <= 350 * len(ids)


def test_row_numbers_are_exact_and_distributed_across_partitions(
    spark, fixed_partitions
):
    df = spark.range(4000).repartition(5).select((col("id") ** 2).alias("square"))
    numbered_df = with_row_number(df, "position", [desc("square")])
    assert values(numbered_df) == [(n**2, 4000 - n) for n in range(4000)]
    assert max_partition_rows(numbered_df) <= 2000


def test_running_totals_accumulate_across_partitions(spark, fixed_partitions):
    totals_df = with_running_total(spark.range(100), "total", col("id"), ["id"])
    assert values(totals_df, "total") == [n * (n + 1) // 2 for n in range(100)]


def test_reports_use_predicate_pushdown_and_column_pruning(spark, tangled_dir, plan_of):
    plan = plan_of(JOBS["place_totals"](spark, tangled_dir))
    assert "EqualTo(propertytype,Residential)" in plan
    assert not any(column in plan for column in ("listprice", "listingid", "notes"))


def test_listings_are_aggregated_before_lookup_join(spark, tangled_dir, plan_of):
    workspace = Workspace(spark, tangled_dir)
    for df in (workspace.gaps(), workspace.resolved_combos()):
        plan = plan_of(df)
        assert plan.index("Join") < plan.index("Aggregate")


def test_typeahead_applies_window_group_limit_before_shuffle(
    spark, tangled_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        JOBS["dropdown_typeahead"](spark, tangled_dir)
    )


@pytest.mark.parametrize("name", ["dropdown_typeahead", "wrong_splits"])
def test_searches_use_equi_joins_without_python_udfs(spark, tangled_dir, plan_of, name):
    plan = plan_of(JOBS[name](spark, tangled_dir))
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoop", "EvalPython")
    )
