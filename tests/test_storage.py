"""Tests for input validation, output tables and scratch directories."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.rows import to_arrow_table, create_df, get_executed_plan
from tidegate.operators.buckets import BUCKET_BYTES_SETTING
from tidegate.schemas import Schema
from tidegate.sinks import folders
from tidegate.sinks.folders import CHECKPOINT_DIR_SETTING, ScratchDir
from tidegate.sinks.tables import AppendTable, ChangeLogTable, KeyedTable, SnapshotTable
from tidegate.sources.tables import InputError, Tables, require_unique_keys

KEY_VALUE_SCHEMA = Schema.of("k", k="int", v="string")


def create_key_value_df(spark, *rows):
    return create_df(spark, "k int, v string, seq int", rows)


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_upserts_replace_whole_rows_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, max_folders=2)
    assert content(table) == []
    table.seed(create_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")))
    table.upsert(create_key_value_df(spark, (1, None), (4, "d")))
    table.upsert(create_key_value_df(spark, (2, "gone")), deleted="true")
    table.seed(create_key_value_df(spark, (9, "too late to seed")))
    assert len(table.current_folders()) == 1
    table.revise(
        before=create_key_value_df(spark, (3,), (4,)),
        after=create_key_value_df(spark, (4, "e"), (5, "f")),
    )
    assert content(table) == [(1, None), (4, "e"), (5, "f")]
    assert len(table.superseded_folders()) == 3


@pytest.mark.parametrize("max_folders", [1, 10])
def test_stale_upsert_does_not_override_newer_update_or_delete(
    spark, tmp_path, max_folders
):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, {"seq": "int"}, max_folders)
    table.seed(
        create_key_value_df(spark, (1, "seed"), (2, "seed"), (3, "seed")).drop("seq")
    )
    table.upsert(
        create_key_value_df(spark, (1, "new", 9), (2, "deleted", 9)), deleted="k = 2"
    )
    table.upsert(
        create_key_value_df(spark, (1, "old", -5), (2, "old", -5), (3, "old", -5))
    )
    assert content(table) == [(1, "new"), (3, "old")]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    previous_df = table.replace(create_key_value_df(spark, (1, "a")))
    failing_df = spark.range(4).selectExpr(
        "id AS k", "IF(id = 3, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    assert content(table) == [(1, "a")]
    table.replace(create_key_value_df(spark, (2, "b")))
    assert content(table) == [(2, "b")]
    assert previous_df.collect() == [(1, "a")]


def test_append_missing_inserts_only_new_keys(spark, tmp_path):
    table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA, "json")
    table.append_missing(create_key_value_df(spark, (1, None)))
    table.append_missing(create_key_value_df(spark, (1, "changed"), (2, "b")))
    lines = [
        line
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, sorted(lines))) == [
        {"k": 1, "v": None},
        {"k": 2, "v": "b"},
    ]


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, max_folders=2)
    table.seed(spark.range(5_000).selectExpr("id AS k", "md5(string(id)) AS v"))
    (base_folder,) = table.current_folders()
    for key in range(3):
        table.upsert(create_key_value_df(spark, (key, "new")), deleted="k = 0")
    assert table.current_folders()[1:] == [base_folder]
    assert content(table)[:2] == [(1, "new"), (2, "new")]


def test_change_log_is_consumed_exactly_once_across_compaction(spark, tmp_path):
    change_log = ChangeLogTable(spark, tmp_path / "journal", KEY_VALUE_SCHEMA)
    consumer = AppendTable(spark, tmp_path / "follower", KEY_VALUE_SCHEMA)
    change_log.append(create_key_value_df(spark, (1, "a")))
    consumer.follow(change_log, KEY_VALUE_SCHEMA.conform)
    change_log.append(create_key_value_df(spark, (2, "b")))
    change_log.append(create_key_value_df(spark, (3, "c")))
    change_log.compact()
    for _ in range(2):
        consumer.follow(change_log, KEY_VALUE_SCHEMA.conform)
    assert content(consumer) == [(1, "a"), (2, "b"), (3, "c")]


def test_directory_listing_is_skipped_unless_pointer_file_is_corrupt(spark, tmp_path):
    for version in range(1, 5001):
        (tmp_path / f"{0:010d}-{version:010d}-old").mkdir()
    (tmp_path / f"{0:010d}-{5000:010d}-old" / "_SUCCESS").touch()
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.upsert(create_key_value_df(spark, (1, "a")))
    with patch.object(folders, "children", side_effect=AssertionError("listed")):
        table.upsert(create_key_value_df(spark, (2, "b")))
        assert (table.last_write(), content(table)) == (5002, [(1, "a"), (2, "b")])
    (tmp_path / "_current").write_text("00000")
    assert (table.last_write(), content(table)) == (5002, [(1, "a"), (2, "b")])


def test_read_by_keys_prunes_buckets(spark, tmp_path, configure):
    configure({BUCKET_BYTES_SETTING: "100"})
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, bucket_by="k")
    table.seed(spark.range(-500, 500).selectExpr("id AS k", "'old' AS v"))
    table.upsert(create_key_value_df(spark, (2, "new"), (3, "new")))
    configure({"spark.sql.shuffle.partitions": "3"})
    result_df = table.read({-1, 2, 9999})
    assert sorted(result_df.collect()) == [(-1, "old"), (2, "new")]
    assert "PartitionFilters: [(_bucket" in get_executed_plan(result_df)
    assert len(list(tmp_path.glob("*/_bucket=*"))) == 8
    assert table.read(set()).isEmpty()
    assert KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA).read().count() == 1000


def test_require_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA).require()


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch_df = ScratchDir(spark).keep(create_key_value_df(spark, (1, "a")))
    with ScratchDir(spark) as scratch:
        _, metrics = scratch.keep_measured(
            create_key_value_df(spark, (2,), (3,)), total="sum(k)"
        )
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch.location.startswith(checkpoint_dir)
    assert not Path(scratch.location.removeprefix("file:")).exists()
    assert (metrics, other_scratch_df.count()) == ({"total": 5}, 1)


def test_schema_mismatch_error_lists_invalid_columns(spark, tmp_path):
    schema = "id bigint, user_code string, ts bigint, amount double"
    pq.write_table(to_arrow_table(schema, []), tmp_path / "deposits.parquet")
    message = "user_code is string, expected bigint; deposits.source_address is missing"
    with pytest.raises(InputError, match=message):
        Tables(spark, tmp_path).check_layout("deposits")


def test_duplicate_lookup_key_is_rejected(spark):
    df = create_key_value_df(spark, (1, "a"), (1, "b"))
    require_unique_keys({"fine": (df, ["k", "v"])})
    with pytest.raises(InputError, match="doubled repeats 1 key"):
        require_unique_keys({"fine": (df, ["v"]), "doubled": (df, ["k"])})
