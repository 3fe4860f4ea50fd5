"""Streaming tests covering late-arriving files, micro-batch replay and restarts."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from jsonquay.ledger import BaseLedger
from jsonquay.queries import drills
from jsonquay.session import create_local_dataframe
from jsonquay.sinks.files import write_parquet
from jsonquay.sources.landing import stream_lines
from jsonquay.sources.snapshot import SCHEMAS
from jsonquay.streaming import loads, registers
from tests.helpers import row_multiset, to_local_path, write_tree


def append_and_read_stream(work, *lines):
    """Append (line number, day, text) tuples to the source directory and read it as a stream."""
    rows = [
        (1, line_no, None, datetime(2025, 3, day), text) for line_no, day, text in lines
    ]
    write_parquet(
        create_local_dataframe(work.spark, rows, SCHEMAS["raw_lines"]),
        work.path("inbox"),
    )
    return work.spark.readStream.schema(SCHEMAS["raw_lines"]).parquet(
        work.path("inbox")
    )


def remove_last_commit(checkpoint):
    """Delete the last checkpoint commit to simulate a crash just after the sink wrote a batch."""
    commits_dir = to_local_path(checkpoint) / "commits"
    last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
    (commits_dir / last_commit).unlink()
    (commits_dir / f".{last_commit}.crc").unlink(missing_ok=True)


def test_loads_backlog_in_batches_then_late_arriving_file(spark, work, tmp_path):
    table = work.empty_table("t")
    checkpoint = work.path("checkpoint")
    source = write_tree(
        tmp_path / "in [1]", {f"{n}/a.jsonl": f'{{"id": {n}}}' for n in range(3)}
    )

    def run_stream():
        lines_df = stream_lines(spark, source, bytes_per_batch=10)
        loads.stream_to_tables(lines_df, [table], checkpoint).awaitTermination()
        return sorted(row.id for row in table.read().collect())

    assert run_stream() == ["0", "1", "2"]
    assert (to_local_path(checkpoint) / "commits" / "2").exists()
    remove_last_commit(checkpoint)
    write_tree(to_local_path(source), {"late": '{"id": 3}', "_tmp=1/x": '{"id": 4}'})
    os.utime(to_local_path(source) / "late", (0, 0))
    assert run_stream() == ["0", "1", "2", "3"]


def test_deduplicates_lines_after_batch_replay(work):
    table = work.empty_table(
        "t", "batch_id bigint, line_no bigint, id string, name string"
    )
    checkpoint = work.path("checkpoint")
    lines_df = append_and_read_stream(work, (1, 28, '{"id": 1}'), (1, 28, '{"id": 1}'))
    loads.stream_distinct_lines(lines_df, table, checkpoint).awaitTermination()
    remove_last_commit(checkpoint)
    lines_df = append_and_read_stream(work, (1, 28, '{"id": 1}'), (2, 1, '{"id": 1}'))
    loads.stream_distinct_lines(lines_df, table, checkpoint).awaitTermination()
    assert row_multiset(table.read().select("line_no", "id")) == row_multiset(
        [(1, "1"), (2, "1")]
    )


def test_replayed_batch_is_not_double_counted(work):
    sink_args = work.table("t"), work.path("t"), work.path("checkpoint")
    registers.count_by_hour(
        append_and_read_stream(work, (1, 1, "{}"), (2, 28, "")), *sink_args
    ).awaitTermination()
    remove_last_commit(work.path("checkpoint"))
    registers.count_by_hour(
        append_and_read_stream(work, (3, 1, '{"id": 0}')), *sink_args
    ).awaitTermination()
    counts_df = (
        work.table("t")
        .read()
        .selectExpr("day(hour_start)", "* EXCEPT (feed, hour_start)")
    )
    assert row_multiset(counts_df) == row_multiset([(1, 2, 2, 1), (28, 1, 0, 0)])


def test_running_stream_writes_both_tables_and_counts_rejected_lines(spark, work):
    tables = [work.empty_table("a"), work.empty_table("b")]
    checkpoint = work.path("checkpoint")
    lines_df = append_and_read_stream(work, (1, 1, '{"id": 1}'), (2, 1, "[]"))
    query = loads.stream_to_tables(
        lines_df, tables, checkpoint, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert [table.read().count() for table in tables] == [1, 1]
        append_and_read_stream(work, (3, 1, '{"id": 2}'), (4, 1, ""))
        query.processAllAvailable()
    finally:
        query.stop()
    assert [table.read().count() for table in tables] == [2, 2]
    assert loads.count_rejected_lines(spark, checkpoint) == 2


def test_restart_after_partial_write_does_not_reread_source(spark, work):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    # The malformed lines are synthetic test data.
    texts = [
        '{"id": 1}',
        '{"id": 1}',
        '{"id": null, "name": ""}',
        "{}",
        '{"id":',
        "",
        None,
    ]
    lines_df = append_and_read_stream(work, *((1, 1, text) for text in texts))
    lines_df = lines_df.mapInArrow(count_rows, lines_df.schema)
    table_a = work.empty_table("a")
    table_b = work.empty_table("b")
    checkpoint = work.path("progress")
    tables = [drills._FlakyRefreshTable(spark, table_a.database, table_a.name), table_b]
    expected = {("1", None): 2, (None, ""): 1, (None, None): 1}

    with pytest.raises(StreamingQueryException, match="catalog is unavailable"):
        loads.stream_to_tables(lines_df, tables, checkpoint).awaitTermination()
    assert [
        row_multiset(work.read(name, "id string, name string")) for name in "ab"
    ] == [expected, {}]
    loads.stream_to_tables(lines_df, tables, checkpoint).awaitTermination()

    assert row_multiset(table_a.read()) == row_multiset(table_b.read()) == expected
    assert loads.count_rejected_lines(spark, checkpoint) == 3
    assert rows_read.value == len(texts)


@pytest.mark.parametrize("note", [".a.written", ".b.written", "rejected-in-1-batches"])
def test_restart_after_ledger_failure_preserves_rows_and_counts(
    spark, work, monkeypatch, note
):
    tables = [work.empty_table("a"), work.empty_table("b")]
    checkpoint = work.path("checkpoint")
    lines_df = append_and_read_stream(work, (1, 1, '{"id": 1}'), (2, 1, "[]"))
    original_write = BaseLedger.write

    def failing_write(ledger, name, **metadata):
        if name.endswith(note):
            raise OSError("the ledger is unavailable")
        original_write(ledger, name, **metadata)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ledger is"
    ):
        patch.setattr(BaseLedger, "write", failing_write)
        loads.stream_to_tables(lines_df, tables, checkpoint).awaitTermination()
    loads.stream_to_tables(
        append_and_read_stream(work), tables, checkpoint
    ).awaitTermination()

    assert [row_multiset(table.read()) for table in tables] == [{("1", None): 1}] * 2
    assert loads.count_rejected_lines(spark, checkpoint) == 1


def test_replayed_batch_updates_upstream_stateful_operator(work):
    table = work.empty_table("t")
    checkpoint = work.path("checkpoint")

    def run_stream(*lines):
        deduplicated_df = append_and_read_stream(work, *lines).dropDuplicates(
            ["line_no"]
        )
        loads.stream_to_tables(deduplicated_df, [table], checkpoint).awaitTermination()

    run_stream((1, 1, '{"id": 1}'))
    remove_last_commit(checkpoint)
    run_stream((1, 1, '{"id": 1}'), (2, 1, '{"id": 2}'))
    assert row_multiset(table.read().select("id")) == {("1",): 1, ("2",): 1}


def test_drills_log_injected_failures_before_recovering(spark, awkward_dir, caplog):
    drills.retry_failed_load(spark, awkward_dir)
    drills.stream_to_both_tables(spark, awkward_dir)
    write_warning, refresh_warning, stream_warning = (
        record.getMessage()
        for record in caplog.records
        if record.name.startswith("jsonquay") and record.levelname == "WARNING"
    )
    assert "attempt 1" in write_warning and "the write stopped" in write_warning
    assert "attempt 2" in refresh_warning and "RefreshError" in refresh_warning
    assert "one table ahead" in stream_warning
