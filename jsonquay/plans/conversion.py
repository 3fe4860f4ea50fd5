"""Convert documents to a table using an inferred schema."""

from pyspark.sql import DataFrame

from jsonquay.operators.nested_schema import infer_merged_schema
from jsonquay.operators.typed_records import (
    compute_control_totals,
    build_storage_schema,
    parse_typed_records,
)
from jsonquay.sinks.table import Table


def convert_documents(files_df: DataFrame, table: Table, location: str) -> DataFrame:
    """Write all records to a new table as typed Snappy Parquet and return its control totals.

    The schema is inferred from these records alone, so neither the table nor its folder may
    already exist. Totals are computed by reading the table back. Invalid documents are skipped.
    """
    if table.spark.catalog.tableExists(table.sql_name):
        raise ValueError(f"{table.sql_name} exists; convert into a new table")
    merged_schema_df = infer_merged_schema(files_df)
    schema = build_storage_schema(merged_schema_df)
    records_df = parse_typed_records(files_df, schema)
    records_df.write.parquet(location, compression="snappy")
    table.declare(location, records_df.schema.toNullable().toDDL())
    return compute_control_totals(table.read(), schema, merged_schema_df)
