"""Tests for the query plan properties needed to scale to large, skewed data."""

import re

import pytest

from tests.support.rows import get_executed_plan
from tidegate.features import dimensions
from tidegate.features.current import risk_features
from tidegate.features.lookups import build_lookups
from tidegate.ingest.changes import decode_changes
from tidegate.jobs import batches
from tidegate.jobs.features import (
    BatchLookups,
    build_cdc_batch,
    run_lookup_refresh,
    open_stored_lookups,
)
from tidegate.operators.frames import aggregate_by
from tidegate.operators.keyed import latest_per_key, lookup_join
from tidegate.operators.ordered import Sample
from tidegate.plans import DEFAULT_AS_OF, decisions, features, investigations
from tidegate.schemas import LOGINS
from tidegate.sinks.tables import KeyedTable
from tidegate.sources.tables import Tables
from tidegate.streaming.runner import StreamOptions, read_input_stream, start


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_to_aggregate_uses_skew_join(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        skewed_df, aggregate_by(skewed_df, ["key"], n="count(*)"), ["key"], how
    )
    joined_df.collect()
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)


def test_latest_per_key_applies_group_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id", "id % 2 AS key")
    plan = get_executed_plan(latest_per_key(df, ["key"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_batch_keys_are_broadcast_before_shuffle_only_when_small(
    spark, tiny, monkeypatch
):
    tables = Tables(spark, tiny.path)
    monkeypatch.setattr(batches, "MAX_LISTED_KEYS", 0)
    with build_cdc_batch(tables.withdraw_cdc) as batch:
        lookups = BatchLookups(batch, tables, DEFAULT_AS_OF, {}).all()
        for name in ("withdrawal_stats_90d", "last_journey", "fan_in_24h"):
            plan = get_executed_plan(lookups[name])
            assert plan.rindex("Exchange hashpartitioning") < plan.index(
                "BroadcastHashJoin"
            )
        monkeypatch.setattr(batches, "MAX_BROADCAST_KEYS", batch.size - 1)
        assert batch.narrow(tables.logins, "user_code") is tables.logins


def test_small_batch_pushes_key_filters_down_to_every_lookup(
    spark, tiny, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    tables = Tables(spark, tiny.path)
    run_lookup_refresh(spark, tiny.path, tmp_path, DEFAULT_AS_OF)
    stored_lookups = open_stored_lookups(spark, tmp_path)
    with build_cdc_batch(tables.withdraw_cdc.limit(8)) as batch:
        for name, lookup_df in (
            BatchLookups(batch, tables, DEFAULT_AS_OF, stored_lookups).all().items()
        ):
            scans = [
                line
                for line in get_executed_plan(lookup_df).splitlines()
                if "FileScan" in line
            ]
            assert scans and all(
                re.search(r"PushedFilters: .*\bIn\(", scan) for scan in scans
            )
            assert (
                name not in stored_lookups or "PartitionFilters: [(_bucket" in scans[0]
            )


def test_scoring_scans_logins_four_times(spark, tiny):
    tables = Tables(spark, tiny.path)
    scored_df = risk_features(
        tables.withdrawals, build_lookups(tables, DEFAULT_AS_OF), DEFAULT_AS_OF
    )
    optimized_plan = scored_df._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation .*device_id", optimized_plan)) == 4


def test_backfill_samples_hot_keys_once_per_key_column(spark, tiny, monkeypatch):
    keys = ["address", "last_device_id", "last_ip", "symbol", "user_code"]
    original_sample, sampled_keys = Sample.of, []

    def sample_spy(df):
        sampled_keys.extend(key for key in keys if key in df.columns)
        return original_sample(df)

    monkeypatch.setattr(Sample, "of", sample_spy)
    features.feature_backfill(spark, tiny.path)
    assert sorted(sampled_keys) == keys


def test_stream_handlers_use_adaptive_query_execution(spark, tiny, tmp_path):
    plans = []

    def stateless_handler(batch_df):
        plans.append(
            get_executed_plan(aggregate_by(batch_df, ["user_code"], n="count(*)"))
        )

    def stateful_handler(batch_df):
        stateless_handler(
            KeyedTable(spark, tmp_path / "table", LOGINS).upsert(batch_df)
        )

    logins_df = read_input_stream(spark, tiny.path, "logins", StreamOptions())
    start(
        logins_df, stateless_handler, tmp_path / "a", StreamOptions()
    ).awaitTermination()
    start(
        logins_df.distinct(), stateful_handler, tmp_path / "b", StreamOptions()
    ).awaitTermination()
    assert [plan.startswith("AdaptiveSparkPlan") for plan in plans] == [True, True]


def test_time_filters_are_pushed_down_and_columns_pruned(spark, tiny, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(
        dimensions.ip_density_24h(Tables(spark, tiny.path).logins, DEFAULT_AS_OF)
    )
    assert "GreaterThanOrEqual(ts,1706572800000), LessThan(ts,1706659200000)" in plan
    assert "ReadSchema: struct<user_code:bigint,ts:bigint,ip:string>" in plan


def test_cdc_payload_is_parsed_once_when_filtered(spark, tiny):
    changes_df = decode_changes(Tables(spark, tiny.path).withdraw_cdc)
    assert (
        get_executed_plan(changes_df.where("op = 'INSERT' AND id > 0")).count(
            "parseJson"
        )
        == 1
    )


def test_rule_evaluation_does_not_shuffle(spark, tiny):
    assert "Exchange" not in get_executed_plan(
        decisions.first_matching_rule(spark, tiny.path)
    )


@pytest.mark.parametrize(
    "query",
    [
        decisions.decide_every_row,
        features.asof_address_fan,
        features.asof_price_gap,
        features.behaviour_features,
        features.control_list_conflicts,
        features.session_features,
        investigations.account_takeover_sequences,
        investigations.linked_account_pairs,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, tiny, query):
    forbidden = "CartesianProduct|NestedLoop|SinglePartition|Python|InArrow|InPandas"
    assert not re.search(forbidden, get_executed_plan(query(spark, tiny.path)))
