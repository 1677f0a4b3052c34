"""Read and write RFC 4180 CSV, configured for lossless round trips of text.

Nulls are written as empty fields and empty strings as ``""``. Quotes are escaped by doubling; backslashes are literal.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from modelmill.sources.parquet import parquet_scan, overwrite_folder

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class CsvExport:
    """Result of a CSV export: row and column counts, and a DataFrame that reads the exported files."""

    n_rows: int
    n_columns: int
    rows: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multiline: bool = False,
    sep: str = ",",
    encoding: str = "utf-8",
    line_sep: str = "\n",
) -> DataFrame:
    """Read CSV files with a header, using an explicit schema. Malformed records raise an error.

    ``multiline`` allows line breaks inside fields, with records terminated by ``line_sep``. Spark cannot split
    multiline files across tasks, so enable it only when the data requires it.
    """
    options = {
        **CSV_OPTIONS,
        "sep": sep,
        "encoding": encoding,
        "mode": "FAILFAST",
        # Spark reads "" as null by default, so set nullValue to a sentinel that does not occur in the data.
        "nullValue": uuid.uuid4().hex,
        # The default is NUL, which the parser would then drop from quoted fields.
        "charToEscapeQuoteEscaping": '"',
    }
    if multiline:
        options |= {"multiLine": True, "lineSep": line_sep}
    return spark.read.schema(schema).options(**options).csv(path)


def overwrite_csv(
    df: DataFrame, path: str, sep: str = ",", encoding: str = "utf-8"
) -> None:
    """Overwrite the CSV directory at ``path``. Every file starts with a header line."""
    if len(df.columns) == 1 and not df.toDF("only").filter("`only` IS NULL").isEmpty():
        raise ValueError(
            "CSV cannot hold a null in a table's only column: the row would be a blank line"
        )
    overwrite_folder(
        df,
        path,
        df.write.options(**CSV_OPTIONS, sep=sep, encoding=encoding, lineSep="\n").csv,
    )


def parquet_to_csv(
    spark: SparkSession,
    source: str,
    destination: str,
    recursive: bool = False,
    sep: str = ",",
    encoding: str = "utf-8",
) -> CsvExport:
    """Convert a ``.parquet`` file, or a directory of them, to a CSV directory. Nested columns become JSON."""
    source_df = parquet_scan(spark, source, recursive, names="*.parquet")
    nested_cols = [
        field.name
        for field in source_df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    serialized_df = source_df.withColumns({name: to_json(name) for name in nested_cols})
    overwrite_csv(serialized_df, destination, sep, encoding)
    exported_df = read_csv(
        spark,
        destination,
        serialized_df.schema,
        multiline=True,
        sep=sep,
        encoding=encoding,
    )
    export = CsvExport(source_df.count(), len(serialized_df.columns), exported_df)
    log.info(
        "Exported %d rows and %d columns to %s",
        export.n_rows,
        export.n_columns,
        destination,
    )
    return export
