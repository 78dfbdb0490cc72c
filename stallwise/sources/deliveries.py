"""Incremental ingestion of Parquet, JSON and CSV files. Each record is loaded once, and corrupt lines never fail a load.

The store tracks each file by the path, size and modification time in Spark's ``_metadata``, so unchanged files are not
reopened. It also keeps a hash of every ingested record. A modified file that still contains all of those records is
treated as appended to or corrected, and only its other records are loaded. Any other modified file is treated as a new
delivery and loaded in full.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader

from stallwise.operators.frames import derive, lookup_join, flag_matched_rows, summarize
from stallwise.operators.ranking import add_row_number
from stallwise.schema import TABLES
from stallwise.session import materialize
from stallwise.sources import files
from stallwise.sources.store import Store

CORRUPT_RECORD_COLUMN = "_corrupt_record"

_FILE_STATE_COLUMNS = ("file_path", "file_size", "file_modification_time")
_RECORD_KEY = ("file_path", "digest", "occurrence")


@dataclass(frozen=True)
class FileBatch:
    """A batch of new or modified ``files`` and their not yet ingested ``records``.

    Records have the source columns, ``file_path`` and ``place``, their row number across the files in order. Malformed
    records keep their raw text in ``_corrupt_record``, and JSON records list their missing fields in ``_omitted``.
    """

    table: str
    files: DataFrame
    records: DataFrame

    def mark_loaded(
        self, store: Store, accepted_df: DataFrame, loaded_at: str
    ) -> Store:
        """Mark the files, and the records whose ``place`` is in ``accepted_df``, as loaded.

        The remaining records are retried if their file changes.
        """
        loaded_files_df = derive(self.files, table_name=f"'{self.table}'", ts=loaded_at)
        loaded_records_df = lookup_join(
            self.records.select("place", *_RECORD_KEY).join(
                accepted_df, "place", "left_semi"
            ),
            loaded_files_df,
            "file_path",
        )
        return store.append("loaded_file", loaded_files_df).append(
            "loaded_record", loaded_records_df
        )


def read_new_files(
    store: Store,
    table: str,
    path: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
) -> FileBatch | None:
    """Read a table's new records from a file, directory or glob. Return None if no file is new or modified.

    Files are processed in name order. ``options`` are passed to the Spark reader, such as the CSV delimiter, quoting
    or encoding.
    """
    spark = store.spark
    table_filter = f"table_name = '{table}'"
    loaded_files_df = store["loaded_file"].filter(table_filter)
    listing_df = spark.read.load(path, "binaryFile").selectExpr(
        "path", *(f"_metadata.{name}" for name in _FILE_STATE_COLUMNS)
    )
    changed_files_df = materialize(
        listing_df.join(loaded_files_df, list(_FILE_STATE_COLUMNS), "left_anti")
    )
    # Safe to collect: one row per file, no larger than the file listing the driver has just built.
    if not (
        paths := [
            files.literal_pattern(row.path)
            for row in changed_files_df.select("path").collect()
        ]
    ):
        return None

    reader = (
        spark.read.option("basePath", path)
        if files.is_directory(spark, path)
        else spark.read
    )
    records_df = materialize(
        _parse_files(
            reader.options(**options or {}), paths, file_format, TABLES[table].columns
        )
    )
    records_df = add_row_number(
        records_df, ["file_path", "_block", "_row"]
    ).withColumnRenamed("position", "place")
    records_df = add_row_number(
        records_df, ["place"], ["file_path", "digest"]
    ).withColumnRenamed("position", "occurrence")
    records_df = materialize(records_df.drop("_block", "_row"))

    latest_delivery_df = summarize(
        loaded_files_df.join(changed_files_df, "file_path", "left_semi"),
        "file_path",
        delivery="max(delivery)",
    )
    loaded_records_df = lookup_join(
        store["loaded_record"].filter(table_filter),
        latest_delivery_df,
        ["file_path", "delivery"],
        "left_semi",
    )
    file_states_df = flag_matched_rows(
        changed_files_df,
        loaded_records_df.join(records_df, list(_RECORD_KEY), "left_anti"),
        ["file_path"],
        "is_replaced",
    )
    file_states_df = materialize(
        derive(
            file_states_df.join(latest_delivery_df, "file_path", "left"),
            delivery="nvl(delivery + int(is_replaced), 1)",
        )
    )
    records_to_skip_df = lookup_join(
        loaded_records_df,
        file_states_df.filter("NOT is_replaced"),
        "file_path",
        "left_semi",
    )
    return FileBatch(
        table,
        file_states_df,
        materialize(
            records_df.join(records_to_skip_df, list(_RECORD_KEY), "left_anti")
        ),
    )


def _parse_files(
    reader: DataFrameReader,
    paths: list[str],
    file_format: str,
    allowed_columns: Sequence[str],
) -> DataFrame:
    """Parse the files, adding each record's file path, position in the file and content hash."""
    if file_format == "csv":
        reader = reader.options(
            header=True,
            enforceSchema=False,
            mode="PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
        raw_df = reader.csv(
            paths, reader.csv(paths).schema.add(CORRUPT_RECORD_COLUMN, "string")
        )
    elif file_format == "json":
        raw_df = reader.text(paths).filter("trim(value) <> ''")
    else:
        raw_df = reader.load(paths, file_format, mergeSchema=True)
    if file_format != "json" and (
        unknown_columns := sorted(
            set(raw_df.columns) - {*allowed_columns, CORRUPT_RECORD_COLUMN}
        )
    ):
        raise ValueError(
            f"Cannot set {unknown_columns}; the columns are {allowed_columns}"
        )
    with_metadata_df = raw_df.selectExpr(
        "*",
        "_metadata.file_path",
        "_metadata.file_block_start AS _block",
        "monotonically_increasing_id() AS _row",
        f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in raw_df.columns)}) AS digest",
    )
    if file_format == "json":
        return _parse_json_lines(with_metadata_df, allowed_columns)
    return (
        with_metadata_df
        if CORRUPT_RECORD_COLUMN in raw_df.columns
        else derive(with_metadata_df, **{CORRUPT_RECORD_COLUMN: "string(NULL)"})
    )


def _parse_json_lines(lines_df: DataFrame, allowed_columns: Sequence[str]) -> DataFrame:
    """Parse JSON lines into string columns, so that amounts lose no precision.

    A line is marked corrupt unless it is a single object whose keys are all in ``allowed_columns``. Spark's JSON
    parsers stop after the first value and would silently drop a second record on the same line. To detect this, the
    line is also wrapped in an array with a sentinel element, which must parse to exactly two elements.
    """
    allowed_keys_expr = f"array({', '.join(map(repr, allowed_columns))})"
    json_schema = ", ".join(f"{name} string" for name in allowed_columns)
    parsed_df = derive(
        lines_df,
        _keys="json_object_keys(value)",
        _fields=f"from_json(value, '{json_schema}')",
    )
    is_single_value = "json_array_length(concat('[', value, ',0]')) <=> 2"
    parsed_df = derive(
        parsed_df,
        **{
            CORRUPT_RECORD_COLUMN: f"IF(size(array_except(_keys, {allowed_keys_expr})) <=> 0 AND {is_single_value}, NULL, value)"
        },
    )
    present_keys = {
        row[0]
        for row in parsed_df.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL")
        .selectExpr("explode(_keys)")
        .distinct()
        .collect()
    }
    column_exprs = {
        name: f"_fields.{name}" for name in allowed_columns if name in present_keys
    }
    return derive(
        parsed_df, _omitted=f"array_except({allowed_keys_expr}, _keys)", **column_exprs
    ).drop("value", "_keys", "_fields")
