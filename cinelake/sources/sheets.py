"""CSV I/O for title sheets: the training export and files exported by other tools."""

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    concat,
    explode,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from cinelake import schemas
from cinelake.feeds import STORE_ID_FIELD
from cinelake.functions.text import to_integer, to_number
from cinelake.operators.frames import compute_once, union_all
from cinelake.sources.parquet import empty_dataframe
from cinelake.sources.tables import Table

HEADER = [STORE_ID_FIELD, *schemas.MEDIA_FIELDS]

# RFC 4180: quotes are escaped by doubling, and backslashes are literal.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With the default charToEscapeQuoteEscaping, the parser drops a NUL next to a quote.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": True, "charToEscapeQuoteEscaping": '"'}
# Multiline CSV is not splittable (one task reads a whole file), so keep files small.
RECORDS_PER_FILE = 250_000

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"


class SheetExport(Table):
    """A flat CSV export. Each export replaces the previous one only once it is fully written."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"store_id string, {schemas.TITLE_SHEET}")

    def _load(self, path: str) -> DataFrame:
        reader = self.spark.read.schema(
            f"{STORE_ID_FIELD} string, {schemas.TITLE_SHEET}"
        )
        return (
            reader.options(**CSV_READ_OPTIONS)
            .csv(path)
            .withColumnRenamed(STORE_ID_FIELD, "store_id")
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = (
            rows.withColumnRenamed("store_id", STORE_ID_FIELD)
            .select(*HEADER)
            .write.format("csv")
        )
        return writer.options(
            **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
        )


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose headers may differ; ``file_id`` is each file's path.

    Files are grouped by header and parsed record by record with Spark's CSV reader. If ``path``
    was written by ``SheetExport``, only the latest export is read.
    """
    lines = spark.read.text(
        SheetExport(spark, path).folder() or str(path), lineSep="\n"
    )
    files_by_header = (
        lines.filter(
            (col("_metadata.file_block_start") == 0) & ~col("value").isin("", "\r")
        )
        .select(
            "_metadata.file_path",
            "value",
            monotonically_increasing_id().alias("number"),
        )
        .groupBy("file_path")
        .agg(min_by("value", "number").alias("header"))
        .groupBy("header")
        .agg(collect_list("file_path"))
    )
    dfs = [
        _read_files_with_header(spark, header, uris)
        for header, uris in files_by_header.collect()
    ]
    empty_df = empty_dataframe(
        spark, ", ".join(f"{name} string" for name in ["file_id", *HEADER])
    )
    return _cast_columns(union_all([empty_df, *dfs]))


def parse_sheet_files(files: DataFrame) -> DataFrame:
    """Parse rows of ``file_id`` and ``csv_text`` (one whole file per row) into typed records.

    Columns are resolved by name from each file's header. Empty or missing cells and unparseable
    numbers become null; the record is not dropped.
    """
    lines = array_remove(regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1), "")
    lines_df = compute_once(files, "lines", lines)
    header_df = compute_once(
        lines_df, "header", transform(_split_cells(get("lines", 0)), _unquote)
    )
    col_indices = array(
        *[array_position("header", name).cast("int") - 1 for name in HEADER]
    )
    records_df = compute_once(header_df, "places", col_indices).select(
        "file_id", "places", explode(F.slice("lines", 2, size("lines"))).alias("record")
    )
    cells_df = compute_once(records_df, "cells", _split_cells(col("record")))
    parsed_df = cells_df.select(
        "file_id",
        *[get("cells", col("places")[i]).alias(name) for i, name in enumerate(HEADER)],
    )
    return _cast_columns(
        parsed_df.withColumns({name: _unquote(col(name)) for name in HEADER})
    )


def _read_files_with_header(
    spark: SparkSession, header: str, uris: list[str]
) -> DataFrame:
    """Read ``file_id`` and any ``HEADER`` columns as strings from files that share a header."""
    names = next(csv.reader([header.removeprefix("\ufeff")]), [""])
    column_map = {name: f"cell{names.index(name)}" for name in names}
    reader = spark.read.schema(", ".join(f"cell{i} string" for i in range(len(names))))
    reader.options(**CSV_READ_OPTIONS).option(
        "lineSep", "\r\n" if header.endswith("\r") else "\n"
    )
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return reader.csv(paths).select(
        col("_metadata.file_path").alias("file_id"),
        *[col(column_map[name]).alias(name) for name in HEADER if name in column_map],
    )


def _cast_columns(df: DataFrame) -> DataFrame:
    return (
        df.withColumns({name: nullif(name, lit("")) for name in HEADER})
        .withColumn("rating", to_number(col("rating")))
        .withColumn("runtime", to_integer(col("runtime")).try_cast("int"))
        .withColumnRenamed(STORE_ID_FIELD, "store_id")
    )


def _split_cells(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1)


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).otherwise(cell)
