"""Release quarantined files that have since been corrected or deleted upstream."""

import uuid

from pyspark.sql import DataFrame

from jsonquay.ledger import BaseLedger
from jsonquay.operators.history import VERSION_ORDER
from jsonquay.operators.latest import latest_per_key
from jsonquay.operators.records import DOCUMENTS, select_fields, with_record_count
from jsonquay.sinks.exactly_once import append_once
from jsonquay.sinks.table import Table
from jsonquay.storage import escape_glob

_DONE_MARKER_TEMPLATE = "replay-{}.done"


def replay_quarantine(
    quarantine_table: Table, versions: DataFrame, table: Table, state_dir: str
) -> DataFrame:
    """Load each quarantined ``file_id`` whose latest version is valid, and release deleted files.

    A path-based bookmark would never reprocess these files. Returns each file's ``version_id``,
    ``outcome`` (``loaded``, ``withdrawn`` or ``held``) and ``loaded_rows``. The outcomes are
    persisted to ``state_dir`` first, so the next call can resume an interrupted replay.
    """
    spark = table.spark
    ledger = BaseLedger(spark, state_dir)
    replay_id = f"replay-{ledger.length(_DONE_MARKER_TEMPLATE) + 1}"
    if not ledger.read(f"{replay_id}.planned"):
        location = f"{state_dir}/outcomes/{uuid.uuid4().hex}"
        _get_replay_outcomes(quarantine_table.read(), versions).write.parquet(location)
        ledger.write(f"{replay_id}.planned", location=location)
    outcomes_df = spark.read.parquet(
        escape_glob(ledger.read(f"{replay_id}.planned")["location"])
    )

    corrected_df = versions.join(
        outcomes_df.filter("outcome = 'loaded'"), "version_id", "semi"
    )
    released_df = outcomes_df.filter("outcome != 'held'")
    if not released_df.isEmpty():
        append_once(select_fields(corrected_df, DOCUMENTS), table, ledger, replay_id)
        quarantine_table.replace(
            quarantine_table.read().join(released_df, "file_id", "anti")
        )
    table.refresh()
    ledger.extend(_DONE_MARKER_TEMPLATE)
    return outcomes_df


def _get_replay_outcomes(quarantined_df: DataFrame, versions: DataFrame) -> DataFrame:
    record_counts_df = with_record_count(
        versions.join(quarantined_df, "file_id", "semi"), DOCUMENTS
    ).selectExpr("file_id", *VERSION_ORDER, "record_count", "body IS NULL AS deleted")
    latest_df = latest_per_key(record_counts_df, ["file_id"], VERSION_ORDER)
    return (
        quarantined_df.select("file_id")
        .join(latest_df, "file_id", "left")
        .selectExpr(
            "file_id",
            "version_id",
            "IF(record_count >= 0, 'loaded', IF(deleted, 'withdrawn', 'held')) AS outcome",
            "coalesce(record_count, 0) AS loaded_rows",
        )
    )
