"""Tests for storage tables, sheets, JDBC databases, the FX archive and the checkpoint directory."""

import os
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from tests.comparison import assert_same_rows, physical_plan, sorted_rows, sorted_values
from tests.tables import utc, local_datetime
from tickloom.plans.fx.snapshots import unify_fx_archive
from tickloom.plans.upkeep.retention import list_superseded_folders
from tickloom.session import (
    run_concurrently,
    get_checkpoint_dir,
    create_small_dataframe,
)
from tickloom.sources import fx_archive
from tickloom.sources.files import Folder
from tickloom.sources.fx_archive import read_fx_archive, read_snapshot_files
from tickloom.sources.jdbc import Database, open_database
from tickloom.sources.sheets import overwrite_sheet, sheet_folder_name
from tickloom.sources.store import AppendTable, MergeTable
from tickloom.sources.warehouse import Warehouse

COUNTS_SCHEMA = "key string, total bigint, day date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)

# Synthetic strings that delimited formats and databases tend to corrupt.
EDGE_CASE_TEXTS = [None, "", " ", " a ", '"', '""', 'a,"b"', "x\ny", "x\r\ny", "\r"]
EDGE_CASE_TEXTS += ["\\", "\\N", "null", "#a", "a\0b", "\ufeffa", "\t", "ทอง😀"]


def add_up(rows):
    return rows.groupBy("key", "day").agg(F.sum("total").alias("total"))


def superseded_folder_names(spark, root):
    return [
        Path(folder).name
        for folder in sorted_values(list_superseded_folders(spark, str(root)), "folder")
    ]


@pytest.fixture
def counts(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, "day")
    table.merge(
        create_small_dataframe(
            spark, [("a", 1, MONDAY), ("a", 1, TUESDAY)], COUNTS_SCHEMA
        ),
        "first",
        add_up,
    )
    return table


def test_append_is_idempotent_per_load_id(spark, tmp_path, settings):
    settings("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = AppendTable(spark, str(tmp_path))
    assert not table.is_loaded()
    table.append(spark.range(2), "one")
    table.append(spark.range(5), "one")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            "two",
        )
    assert sorted_values(table.read(), "id") == [0, 1]
    table.append(spark.range(1), "two")
    assert sorted_values(table.read(), "id") == [0, 0, 1]


def test_append_retry_after_partial_commit_preserves_published_files(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path))
    move_into = Folder.move_into
    table.append(spark.range(-1, 0), "earlier")
    with monkeypatch.context() as patch:
        patch.setattr(
            Folder,
            "move_into",
            lambda folder, target, _: move_into(folder, target, ["part-00000*"]),
        )
        table.append(spark.range(0, 4, 1, 2), "one")
    published_files = spark.read.parquet(str(tmp_path / "load_id=one")).inputFiles()
    assert not table.has_load("one")
    assert sorted_values(table.read(), "id") == [-1]
    table.append(spark.range(0, 4, 1, 2), "one")
    assert set(published_files) < set(table.read().inputFiles())
    assert sorted_values(table.read(), "id") == [-1, 0, 1, 2, 3]


def test_append_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        AppendTable(spark, str(tmp_path)).append(spark.range(1), "../elsewhere")


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path, counts
):
    monday_files = counts.read([str(MONDAY)]).inputFiles()
    for _ in range(2):
        counts.merge(
            create_small_dataframe(
                spark, [("a", 5, TUESDAY), ("b", 2, TUESDAY)], COUNTS_SCHEMA
            ),
            "second",
            add_up,
        )
    assert sorted_rows(counts.read()) == [
        ("a", 1, MONDAY),
        ("a", 6, TUESDAY),
        ("b", 2, TUESDAY),
    ]
    assert counts.read([str(MONDAY)]).inputFiles() == monday_files
    assert superseded_folder_names(spark, tmp_path) == ["day=2024-01-02"]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, counts):
    updates_df = create_small_dataframe(spark, [("a", 5, MONDAY)], COUNTS_SCHEMA)
    with pytest.raises(PySparkException):
        counts.merge(
            updates_df,
            "second",
            lambda rows: add_up(rows).withColumn(
                "key", raise_error("lost").cast("string")
            ),
        )
    assert sorted_values(counts.read(), "total") == [1, 1]
    counts.merge(updates_df, "second", add_up)
    assert sorted_values(counts.read(), "total") == [1, 6]


def test_replacing_partition_with_no_rows_drops_it(spark, counts):
    counts.commit(
        create_small_dataframe(spark, [], COUNTS_SCHEMA),
        "second",
        replacing=[str(MONDAY)],
    )
    assert counts.dates() == [str(TUESDAY)]


def test_unpartitioned_merge_supersedes_entire_previous_write(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "nested" / "counts"), COUNTS_SCHEMA)
    for load_id in ("first", "second"):
        table.merge(
            create_small_dataframe(spark, [("a", 1, MONDAY)], COUNTS_SCHEMA),
            load_id,
            add_up,
        )
    assert sorted_values(table.read(), "total") == [2]
    assert [
        name.partition("-")[0] for name in superseded_folder_names(spark, tmp_path)
    ] == ["write=v1"]


def test_overwrite_sheet_replaces_contents_and_round_trips_values(spark, tmp_path):
    timestamp = "2024-03-10 02:30:00.000001"
    rows = [
        (text, 0.1 + 0.2, Decimal("-1.50"), local_datetime(timestamp), utc(timestamp))
        for text in EDGE_CASE_TEXTS
    ] + [(None,) * 5]
    schema = "text string, price double, change decimal(5,2), shown timestamp_ntz, at timestamp"
    df = create_small_dataframe(spark, rows, schema)
    overwrite_sheet(spark.range(50), str(tmp_path), "prices")
    assert sorted_rows(overwrite_sheet(df, str(tmp_path), "prices")) == sorted_rows(df)


@given(st.text(min_size=1), st.text(min_size=1))
def test_sheet_folder_names_are_path_safe_and_unique(name, other_name):
    folder = sheet_folder_name(name)
    assert folder[0].isalnum() and set(folder) <= set(
        "abcdefghijklmnopqrstuvwxyz0123456789_-"
    )
    assert (folder == sheet_folder_name(other_name)) == (name == other_name)
    assert (folder == sheet_folder_name(name.upper())) == (name == name.upper())


def test_marts_are_registered_in_catalog_unless_warehouse_is_temporary(spark, tmp_path):
    for folder, row_count in (("old", 1), ("new", 2), ("new", 3)):
        Warehouse.at(spark, os.path.relpath(tmp_path / folder)).replace_mart(
            "sizes", spark.range(row_count)
        )
        assert spark.table("fact.sizes").count() == row_count
    Warehouse.at(spark, None).replace_mart("sizes", spark.range(9))
    assert spark.table("fact.sizes").count() == 3
    assert Warehouse.at(spark, str(tmp_path / "old")).read_mart("sizes").count() == 1


def test_failed_rebuild_preserves_previous_mart_version(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path))
    original_df = warehouse.replace_mart("steady", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace_mart(
            "steady",
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
        )
    assert (
        warehouse.read_mart("steady").count() == spark.table("fact.steady").count() == 2
    )

    warehouse.replace_mart("steady", spark.range(0))
    assert warehouse.read_mart("steady").isEmpty() and original_df.count() == 2
    assert superseded_folder_names(spark, tmp_path) == ["v00000001", "v00000002"]


@pytest.fixture
def machine_in_new_york(spark):
    java_timezone = spark._jvm.java.util.TimeZone
    original_timezone = java_timezone.getDefault()
    java_timezone.setDefault(java_timezone.getTimeZone("America/New_York"))
    yield
    java_timezone.setDefault(original_timezone)


def test_jdbc_append_preserves_source_rows_without_duplicates_from_task_retries(
    spark, settings, monkeypatch
):
    settings("spark.tickloom.jdbc.connections", "3")
    rows = [
        (text, 1 / 3, utc("2024-11-03 04:00:00.000001"))
        for text in [*EDGE_CASE_TEXTS, "x" * 40_000, "a", "a"]
    ]
    df = create_small_dataframe(
        spark, [*rows, (None, None, None)], "exchange string, usd double, at timestamp"
    )
    original_insert = Database._insert
    duplicate_counts = iter([4])

    def insert_with_duplicates_on_first_call(database, new_df, table):
        original_insert(
            database, new_df.union(new_df.limit(next(duplicate_counts, 0))), table
        )

    monkeypatch.setattr(Database, "_insert", insert_with_duplicates_on_first_call)
    with open_database(spark) as database:
        for load_id in ("first", "first", "second"):
            database.append(df, "polls", load_id)
        stored_df = database.read("polls", df.schema, split_by="at")
        assert_same_rows(stored_df, df.union(df))
        assert "[numPartitions=3]" in physical_plan(stored_df)


def test_jdbc_preserves_existing_table_definition_and_timestamps_in_non_utc_jvm(
    spark, machine_in_new_york
):
    dst_edge_cases = [
        "2024-03-10 02:30:00.000001",
        "2024-03-10 03:30",
        "2024-11-03 05:30",
        "2024-11-03 06:30",
    ]
    rows = [(None, utc(timestamp), "ทอง ") for timestamp in dst_edge_cases] + [
        (2.0, None, None)
    ]
    df = create_small_dataframe(
        spark, rows, "usd double, create_at_bi timestamp, exchange string"
    )
    with open_database(spark) as database:
        database.execute(
            "CREATE TABLE raw.bitcoin (exchange VARCHAR(20), create_at_bi TIMESTAMP, usd DOUBLE CHECK (usd > 0))",
            "INSERT INTO raw.bitcoin VALUES ('old', '2024-01-01 00:05:00', 3)",
        )
        database.append(df, "raw.bitcoin")
        with pytest.raises(Py4JJavaError, match="check constraint"):
            database.replace(df.withColumn("usd", lit(-1.0)), "raw.bitcoin")
        stored_df = database.read(
            "raw.bitcoin", df.schema, predicates=["usd > 0", "usd IS NULL"]
        )
        assert sorted_rows(stored_df) == [*rows, (3.0, utc("2024-01-01 00:05"), "old")]


def test_jdbc_credentials_are_read_from_config_and_password_is_hidden_from_repr(
    spark, settings
):
    # Dummy credentials for testing only.
    for name, value in {
        "url": "jdbc:example://host/db",
        "user": "reader",
        "password": "made-up",
    }.items():
        settings(f"spark.tickloom.jdbc.{name}", value)
    with open_database(spark) as database:
        assert database.url == "jdbc:example://host/db"
        assert database.properties == {"user": "reader", "password": "made-up"}
        assert "made-up" not in repr(database)


def test_archive_read_handles_schema_drift(spark, tmp_path):
    files = {
        "exchange_rate_2024-01-01_00:00:05.parquet": {
            "create_at_bi": ["2024-01-01 00:00:05"],
            "timestamp": [1],
            "base": ["USD"],
            "rates": [{"USD": 1, "THB": 35}],
        },
        "deep/b.parquet": {
            "create_at_bi": [utc("2024-01-02")] * 2,
            "base": [None] * 2,
            "rates": [{"THB": 35.5, "EUR": None}, None],
        },
        "no suffix": {
            "create_at_bi": pa.array(
                [local_datetime("2024-01-03")], pa.timestamp("ns")
            ),
            "timestamp": [3],
            "license": ["long small print"],
            "rates": [{"IRR": 2**60, "ZWL": 0}],
        },
        "no_rates": {"create_at_bi": [utc("2024-01-04")], "rates": [None]},
    }
    (tmp_path / "deep").mkdir()
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    plan = physical_plan(read_fx_archive(spark, str(tmp_path)))
    assert "FileScan parquet" in plan and "license" not in plan and "Arrow" not in plan
    assert sorted_rows(unify_fx_archive(spark, str(tmp_path))) == [
        (utc("2024-01-01 00:00:05"), 1, "USD", "THB", 35.0),
        (utc("2024-01-01 00:00:05"), 1, "USD", "USD", 1.0),
        (utc("2024-01-02"), None, None, "THB", 35.5),
        (utc("2024-01-03"), 3, None, "IRR", 2.0**60),
        (utc("2024-01-03"), 3, None, "ZWL", 0.0),
    ]


def test_archive_is_scanned_in_bounded_disjoint_file_batches(
    spark, tmp_path, monkeypatch
):
    rates = {
        "a": 1,
        "a*": 2,
        "[a]": 3,
        "{a,b}": 4,
        "100%25 +ทอง": 5,
        "00:00:05": 6.5,
        "b?": 7.5,
    }
    for name, rate in rates.items():
        pq.write_table(
            pa.table({"license": ["long small print"], "rates": [{"THB": rate}]}),
            tmp_path / name,
        )
    original_scan, scan_dfs = fx_archive._scan, []
    monkeypatch.setattr(fx_archive, "FILES_PER_SCAN", 2, raising=False)
    monkeypatch.setattr(
        fx_archive,
        "_scan",
        lambda *args: scan_dfs.append(original_scan(*args)) or scan_dfs[-1],
    )
    assert sorted_rows(
        read_fx_archive(spark, str(tmp_path)), "file_name", "rate"
    ) == sorted(rates.items())
    assert sorted(len(df.inputFiles()) for df in scan_dfs) == [1, 2, 2, 2]
    for plan in map(physical_plan, scan_dfs):
        assert (
            "FileScan parquet" in plan and "license" not in plan and "Arrow" not in plan
        )


def test_reading_small_files_does_not_launch_one_task_per_file(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_read_tasks(count):
        rates = {f"00:{i:04d}": i for i in range(count)}
        for name, rate in rates.items():
            pq.write_table(pa.table({"rates": [{"THB": rate}]}), tmp_path / name)
        file_names_df = create_small_dataframe(
            spark, zip([*rates, "absent"]), "file_name string"
        )
        job_group = f"reading-{count}-files"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            for df in (
                read_snapshot_files(spark, str(tmp_path), file_names_df),
                read_fx_archive(spark, str(tmp_path)),
            ):
                assert (
                    dict(df.select("file_name", "rate").collect()) == rates
                    and df.count() == count
                )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = {
            stage_id
            for job_id in tracker.getJobIdsForGroup(job_group)
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        return sum(
            stage.numCompletedTasks
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )

    baseline_task_count = count_read_tasks(200)
    assert 0 < count_read_tasks(600) < baseline_task_count + 20


def test_arrow_decoding_matches_native_scan_and_large_files_are_still_scanned(
    spark, tmp_path, monkeypatch
):
    timestamp = local_datetime("2024-03-10 02:30:00.000001")
    files = {
        "00:00:05": {
            "create_at_bi": ["2024-03-10T02:30:00"],
            "timestamp": [1],
            "rates": [{"THB": 35, "ZWL": 0.0}],
        },
        "100%25 +ทอง": {
            "create_at_bi": [timestamp] * 3,
            "rates": [{"A.B": 1.5, "IRR": 2**60 + 1}, None, {"IRR": 2}],
        },
        "[a]*": {
            "create_at_bi": pa.array([-1_500], pa.timestamp("ns")),
            "timestamp": [1.9],
            "rates": [{"A": None}],
        },
        "zoned": {
            "create_at_bi": pa.array([5], pa.timestamp("s", "Asia/Bangkok")),
            "timestamp": [timestamp],
            "base": [7],
        },
        "seconds": {
            "create_at_bi": [1_700_000_000],
            "timestamp": [" 12 "],
            "base": [None],
            "rates": [None],
        },
        "coded": {
            "base": pa.array(["USD"]).dictionary_encode(),
            "timestamp": pa.array([3], pa.int16()),
        },
        "long": {
            "timestamp": range(1_200),
            "rates": [{"THB": i, "EUR": i / 7} for i in range(1_200)],
        },
        "no rows": {"timestamp": pa.array([], pa.int64())},
        "no values": {"license": ["long small print"] * 2},
        "large": {"license": [os.urandom(2**21)], "rates": [{"THB": 36.5}]},
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    far_future_table = pa.table({"create_at_bi": [local_datetime("2500-01-01")]})
    pq.write_table(
        far_future_table, tmp_path / "int96", use_deprecated_int96_timestamps=True
    )
    scanned_df = read_snapshot_files(spark, str(tmp_path))

    for i in range(40):
        pq.write_table(
            pa.table({"timestamp": pa.array([], pa.int64())}), tmp_path / f"no rows {i}"
        )
    original_scan = fx_archive._scan
    scanned_paths = []
    monkeypatch.setattr(
        fx_archive,
        "_scan",
        lambda *args: scanned_paths.extend(args[-1]) or original_scan(*args),
    )
    assert sorted_rows(read_snapshot_files(spark, str(tmp_path))) == sorted_rows(
        scanned_df
    )
    assert scanned_df.count() == 2_414 and [
        Path(path).name for path in scanned_paths
    ] == ["large"]


def test_small_file_decoding_avoids_per_currency_footer_lookups(tmp_path, monkeypatch):
    rates = {"USD": 1} | {f"C{i}": i + 0.5 for i in range(150)}
    pq.write_table(pa.table({"base": ["USD"], "rates": [rates]}), tmp_path / "a")
    original_kind = fx_archive._kind
    inspected_columns = []
    monkeypatch.setattr(
        fx_archive,
        "_kind",
        lambda column: inspected_columns.append(column.path) or original_kind(column),
    )
    [batch] = fx_archive._decode_files(
        [pa.record_batch({"file_name": ["a"], "path": [f"file:{tmp_path}/a"]})]
    )
    [row] = batch.to_pylist()
    assert dict(zip(row["currencies"], row["rates"])) == rates
    assert inspected_columns == ["base", "rates.USD"]


def test_batch_decoding_preserves_per_file_nulls_duplicates_and_types(
    spark, tmp_path, monkeypatch
):
    files = {
        "empty": {"base": pa.array([], pa.string())},
        "nulls": {"base": [None, "EUR"], "rates": [None, {"THB": None, "JPY": 160.5}]},
        "plain": {"timestamp": [7], "rates": [1.5]},
        "twice": {
            "rates": [{"THB": 35, "ZWL": 0.0}] * 2,
            "license": ["small print"] * 2,
            "timestamp": ["8"] * 2,
        },
    }
    for name, columns in files.items():
        pq.write_table(pa.table(columns), tmp_path / name)
    monkeypatch.setattr(fx_archive, "FEW_FILES", 0)
    monkeypatch.setattr(
        fx_archive, "_spread", lambda files_df, count: files_df.coalesce(1)
    )
    result_df = read_snapshot_files(spark, str(tmp_path)).drop("create_at_bi")
    assert Counter(sorted_rows(result_df)) == {
        ("nulls", None, None, None, None): 1,
        ("nulls", None, "EUR", "JPY", 160.5): 1,
        ("plain", 7, None, None, None): 1,
        ("twice", 8, None, "THB", 35.0): 2,
        ("twice", 8, None, "ZWL", 0.0): 2,
    }


def test_archive_listing_is_recursive_and_skips_hidden_and_empty_files(spark, tmp_path):
    archive = tmp_path / "old 100% ทอง"
    for name in (
        "a",
        "2024/a",
        "2024/01 %20/b",
        "_day=1/c",
        "_draft",
        ".d",
        "e._COPYING_",
        "_temporary/f",
    ):
        (archive / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"base": [name], "rates": [{"THB": 35}]}), archive / name
        )
    (archive / "empty").touch()
    assert sorted_values(read_fx_archive(spark, str(archive)), "base") == [
        "2024/01 %20/b",
        "2024/a",
        "_day=1/c",
        "a",
    ]
    assert sorted_values(read_fx_archive(spark, f"{archive}/20*"), "base") == [
        "2024/01 %20/b",
        "2024/a",
    ]
    file_names_df = create_small_dataframe(
        spark,
        zip(["a", "a", "2024", "_day=1/c", "_draft", "empty", None]),
        "file_name string",
    )
    assert sorted_values(
        read_snapshot_files(spark, str(archive), file_names_df), "base"
    ) == ["2024/a", "a"]
    with pytest.raises(PySparkException, match="PATH_NOT_FOUND"):
        read_fx_archive(spark, str(tmp_path / "absent"))


def test_temporary_warehouse_uses_session_checkpoint_dir(spark):
    assert Warehouse.at(spark, None).root.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_explicit_checkpoint_dir_and_jdbc_url():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        sparkContext=sc, conf=SimpleNamespace(get={}.get, getAll={})
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    with pytest.raises(ValueError, match="spark.tickloom.jdbc.url"), open_database(
        cluster_session
    ):
        pass


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, *[lambda: completed.append(1)] * 20])
    assert len(completed) == 20
