"""Tests for catalog tables, partition management and fault-tolerant appends."""

from datetime import date

import pytest

from jsonquay.ledger import BaseLedger
from jsonquay.plans.retry import RetriesExhausted, load_with_retries
from jsonquay.session import create_local_dataframe
from jsonquay.sinks.exactly_once import append_once, is_complete
from jsonquay.sinks.files import write_parquet
from jsonquay.sinks.keyed import KeyedTable
from jsonquay.sinks.partitions import repair_partitions, replace_partitions
from jsonquay.sinks.table import RefreshError, Table, publish
from jsonquay.storage import Folder
from tests.helpers import row_multiset, data_files, create_pairs_df, write_tree

PAIRS = [("1", "a"), ("1", "a"), (None, ""), ("", None)]


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    id_expr = "IF(id = 99, raise_error('disk on fire'), string(id))"
    return spark.range(100, numPartitions=20).selectExpr(
        f"{id_expr} AS id", "'x' AS name"
    )


def create_date_partitioned_table(work):
    schema = "id string, name string, dt date"
    return work.table("t").declare(work.path("t"), schema, partition_by=["dt"])


def test_drop_table_preserves_data_files(spark, work):
    table = work.table_of("t", create_pairs_df(spark, PAIRS))
    files = data_files(work.path("t"))
    work.empty_table("t")
    table.drop()
    assert data_files(work.path("t")) == files
    assert row_multiset(work.empty_table("t").read()) == row_multiset(PAIRS)


@pytest.mark.parametrize("provider", ["parquet", "orc"])
def test_publish_appends_by_column_name_in_each_format(spark, work, provider):
    table = work.table("t")
    df = create_pairs_df(spark, PAIRS)
    publish(df, table, work.path("t"), provider)
    publish(df.select("name", "id"), table, work.path("t"), provider)
    assert row_multiset(table.read()) == row_multiset(PAIRS * 2)
    assert all(name.endswith(provider) for name in data_files(work.path("t")))

    table.replace(table.read().distinct())
    assert row_multiset(table.read()) == row_multiset(set(PAIRS))


def test_recreated_table_retains_rewrites_and_later_appends(spark, work):
    table = work.table_of("t", create_pairs_df(spark, PAIRS))
    for _ in range(2):
        table.replace(table.read().distinct())
    table.append(create_pairs_df(spark, [("2", "later")]))
    table.drop()
    assert row_multiset(work.empty_table("t").read()) == row_multiset(
        [*set(PAIRS), ("2", "later")]
    )


def test_failed_rewrite_leaves_table_unchanged(spark, work):
    table = work.table_of("t", create_pairs_df(spark, PAIRS))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(create_failing_df(spark))
    table.refresh()
    assert row_multiset(table.read()) == row_multiset(PAIRS)


def test_write_parquet_rejects_invalid_codec_and_streaming_sink_dir(spark, tmp_path):
    df = create_pairs_df(spark, PAIRS)
    with pytest.raises(ValueError, match="codec"):
        write_parquet(df, str(tmp_path), codec="zip")
    with pytest.raises(ValueError, match="streaming file sink"):
        write_parquet(df, write_tree(tmp_path, {"_spark_metadata/0": "v1"}))


def test_repair_registers_only_valid_non_empty_date_partitions(spark, work):
    df = create_pairs_df(spark, PAIRS)
    for subdir in (
        "dt=2025-01-05",
        "dt=latest",
        "dt=2025-02-30",
        "2025-01-06",
        "dt=2025-01-07/x",
    ):
        write_parquet(df, work.path(f"t/{subdir}"))
    write_parquet(df.filter("false"), work.path("t/dt=2025-01-08"))
    table = create_date_partitioned_table(work)
    table.add_partitions([{"dt": date(2024, 1, 1)}])
    assert table.read().count() == 0

    assert repair_partitions(table) == ["dt=2025-01-05"]

    assert row_multiset(table.read()) == row_multiset(
        (*row, date(2025, 1, 5)) for row in PAIRS
    )
    assert row_multiset(table.partitions()) == row_multiset(
        [("dt=2024-01-01",), ("dt=2025-01-05",)]
    )
    assert repair_partitions(table) == []


def test_repair_handles_non_date_partitions_and_unpartitioned_tables(spark, work):
    write_parquet(
        create_pairs_df(spark, PAIRS[:2]), work.path("t"), partition_by=["name"]
    )
    table = work.table("t").declare(
        work.path("t"), "id string, name string", partition_by=["name"]
    )
    assert repair_partitions(table) == ["name=a"]

    unpartitioned_table = work.empty_table("flat")
    assert unpartitioned_table.read().count() == 0
    write_parquet(create_pairs_df(spark, PAIRS), work.path("flat"))
    assert repair_partitions(unpartitioned_table) == []
    assert unpartitioned_table.read().count() == len(PAIRS)


def test_failed_repair_reports_cause(work):
    with pytest.raises(RefreshError, match="TABLE_OR_VIEW_NOT_FOUND"):
        repair_partitions(work.table("missing"))


def test_cleared_partition_stays_empty_after_repair_and_accepts_appends(spark, work):
    table = create_date_partitioned_table(work)
    dates = [date(2025, 1, day) for day in (1, 2, 3)]

    def create_df(*rows):
        return create_local_dataframe(spark, rows, "id string, name string, dt date")

    table.append(create_df(("1", "old", dates[0]), ("2", "old", dates[1])))
    with pytest.raises(RuntimeError, match="0 rows instead of 1"):
        replace_partitions(table, create_df(), dates, expected_rows=1)
    replace_partitions(table, create_df(("3", "new", dates[2])), dates[1:])
    repair_partitions(table)
    table.append(create_df(("4", "later", dates[1])))

    assert row_multiset(table.read().select("id", "dt")) == row_multiset(
        zip("143", dates)
    )
    table.drop()
    assert row_multiset(
        create_date_partitioned_table(work).read().select("id", "dt")
    ) == row_multiset(zip("143", dates))


def test_retried_load_exposes_no_rows_from_failed_attempts(spark, work, monkeypatch):
    table = work.table_of("t", create_pairs_df(spark, PAIRS))
    state_dir = work.path("state")
    with pytest.raises(RetriesExhausted, match="disk on fire"):
        load_with_retries(
            lambda: create_failing_df(spark), table, state_dir, "load", max_retries=0
        )
    table.refresh()
    assert row_multiset(table.read()) == row_multiset(PAIRS)

    def failing_refresh(_):
        raise RefreshError("no catalog")

    with monkeypatch.context() as patch, pytest.raises(
        RetriesExhausted, match="no catalog"
    ):
        patch.setattr(Table, "refresh", failing_refresh)
        load_with_retries(
            lambda: create_pairs_df(spark, PAIRS),
            table,
            state_dir,
            "load",
            max_retries=1,
        )
    assert not is_complete(BaseLedger(spark, state_dir), "load")

    for _ in range(2):
        errors = load_with_retries(
            lambda: create_pairs_df(spark, PAIRS), table, state_dir, "load"
        )
        assert row_multiset(table.read()) == row_multiset(PAIRS * 2)
        assert (
            len(errors) == 3
            and "disk on fire" in errors[0]
            and "no catalog" in errors[2]
        )


def test_append_once_resumes_after_partial_file_move(spark, work, monkeypatch):
    table = work.empty_table("t")
    ledger = BaseLedger(spark, work.path("state"))
    df = spark.range(40, numPartitions=4).selectExpr("string(id) AS id", "'x' AS name")
    original_move = Folder.move

    def failing_move(folder, name, destination):
        if name.startswith("part-00002"):
            raise OSError("connection lost")
        original_move(folder, name, destination)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move", failing_move)
        append_once(df, table, ledger, "load")
    assert not append_once(df, table, ledger, "load")
    assert row_multiset(table.read()) == row_multiset(df)


def test_keyed_table_is_compacted_only_when_size_doubles(spark, work):
    keyed_table = KeyedTable(work.table("t"), ["id"], ["version"])
    keyed_table.declare(work.path("t"), "id bigint, version int, name string")

    def upsert_rows(num_rows, version):
        df = spark.range(num_rows, numPartitions=1)
        keyed_table.merge(
            df.selectExpr("id", f"{version} AS version", "md5(string(id)) AS name")
        )

    upsert_rows(1000, 1)
    initial_location = keyed_table.stored.storage().location
    upsert_rows(10, 3)
    upsert_rows(10, 3)
    assert keyed_table.stored.storage().location == initial_location
    assert row_multiset(keyed_table.view.read().select("version")) == {
        (3,): 10,
        (1,): 990,
    }

    upsert_rows(1000, 2)
    assert row_multiset(keyed_table.stored.read().select("version")) == {
        (3,): 10,
        (2,): 990,
    }
    assert row_multiset(keyed_table.view.read()) == row_multiset(
        keyed_table.stored.read()
    )

    upsert_rows(1, 4)
    keyed_table.stored.drop()
    keyed_table.declare(work.path("t"), "id bigint, version int, name string")
    assert row_multiset(keyed_table.view.read().select("version")) == {
        (4,): 1,
        (3,): 9,
        (2,): 990,
    }
