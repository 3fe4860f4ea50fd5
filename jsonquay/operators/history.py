"""Change history for record names and source file versions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from jsonquay.functions.sql import aliased_columns
from jsonquay.operators.latest import latest_per_key
from jsonquay.operators.records import DOCUMENTS, LINES, Field, select_fields
from jsonquay.operators.stretches import find_islands
from jsonquay.scratch import materialize

# Sort keys that order lines by arrival and a file's versions by creation.
ARRIVAL_ORDER = ("landed_at", "batch_id", "line_no")
VERSION_ORDER = ("changed_at", "version_id")


def build_name_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per id. The current row has a NULL ``valid_to``."""
    records = select_fields(lines, LINES, keep=ARRIVAL_ORDER).filter("id IS NOT NULL")
    return find_islands(records, "id", "name", ARRIVAL_ORDER).selectExpr(
        "id",
        "stretch_no AS version_no",
        "name",
        "start.landed_at AS valid_from",
        "next_start.landed_at AS valid_to",
    )


def latest_names(lines: DataFrame) -> DataFrame:
    """Return the latest ``name`` for each non-null ``id``, by arrival order."""
    records = select_fields(lines, LINES, keep=ARRIVAL_ORDER).filter("id IS NOT NULL")
    return latest_per_key(records, ["id"], ARRIVAL_ORDER).select("id", "name")


def current_rows(
    files: DataFrame,
    versions: DataFrame,
    fields: Sequence[Field],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns and record fields from the latest version of each file.

    Bodies are parsed before the joins, so only the selected fields are shuffled.
    """
    changes = versions.select("file_id", *VERSION_ORDER)
    latest = materialize(
        latest_per_key(changes, ["file_id"], VERSION_ORDER).drop("changed_at")
    )
    originals = select_fields(files, DOCUMENTS, fields, ["file_id", *keep])
    # Use an outer join because Spark would push an anti join below the parsing step.
    unchanged = originals.join(latest, "file_id", "left").filter("version_id IS NULL")
    changed_files = files.select("file_id", *keep).join(latest, "file_id")
    changed = select_fields(versions, DOCUMENTS, fields, ["version_id"]).join(
        changed_files, "version_id"
    )
    return unchanged.unionByName(changed).drop("file_id", "version_id")


def rows_as_of(
    files: DataFrame, versions: DataFrame, fields: Sequence[Field], as_of: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the record fields at ``as_of``, a naive UTC datetime."""
    cutoff = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
    return current_rows(
        files.filter(f"landed_at <= {cutoff}"),
        versions.filter(f"changed_at <= {cutoff}"),
        fields,
    )


def version_changes(files: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute each version's net change in record count per id and name.

    Each body is parsed once. Its records count +1 for its own version and -1 for the next.
    """
    matched_versions = versions.join(files, "file_id", "semi")
    version_chain = materialize(
        find_islands(
            matched_versions, "file_id", "version_id", VERSION_ORDER
        ).selectExpr(
            "file_id",
            "version_id",
            "stretch_no",
            "next_start.version_id AS next_version_id",
        )
    )
    initial_versions = version_chain.filter("stretch_no = 1").selectExpr(
        "file_id", "bigint(NULL) AS version_id", "version_id AS next_version_id"
    )
    original_bodies = files.select("file_id", "body").join(initial_versions, "file_id")
    updated_bodies = versions.select("version_id", "body").join(
        version_chain, "version_id"
    )
    bodies = original_bodies.unionByName(updated_bodies.drop("stretch_no"))
    signs_sql = "stack(2, version_id, 1, next_version_id, -1) AS (version_id, sign)"
    return (
        select_fields(bodies, DOCUMENTS, keep=initial_versions.columns)
        .selectExpr("file_id", "id", "name", signs_sql)
        .filter("version_id IS NOT NULL")
        .groupBy("version_id", "file_id", "id", "name")
        .agg(*aliased_columns(row_change="sum(sign)"))
        .filter("row_change != 0")
    )
