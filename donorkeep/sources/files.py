"""Parquet, CSV and JSON readers and writers configured for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from donorkeep.sources.storage import check_overwritable

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": f"{_TIMESTAMP_FORMAT}XXX",
}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
_CSV_ROWS_PER_FILE = 1_000_000

# RFC 4180 quoting. Spark's defaults would trim whitespace and treat a backslash as an escape character.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _write(frame: DataFrame, path: str, file_format: str, **options) -> None:
    frame.write.save(
        check_overwritable(frame.sparkSession, path),
        file_format,
        "overwrite",
        **options,
    )


def write_parquet(frame: DataFrame, path: str, **options) -> None:
    """Write a DataFrame as Parquet, overwriting any previous output."""
    _write(frame, path, "parquet", **options)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with headers, overwriting any previous output.

    Nulls are written as empty fields and empty strings as ``""``. Arrays, maps and structs are serialized as JSON.
    """
    nested_cols = [
        field.name
        for field in frame.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    serialized_df = (
        frame.withColumns({name: to_json(name) for name in nested_cols})
        if nested_cols
        else frame
    )
    _write(
        serialized_df,
        path,
        "csv",
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files in the dialect of ``write_csv``, failing on a header mismatch or malformed row."""
    # Spark reads "" as null unless nullValue is set to something else. Empty fields are read as null either way.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_json(frame: DataFrame, path: str) -> None:
    """Write a DataFrame as JSON Lines with explicit nulls, overwriting any previous output."""
    _write(frame, path, "json", ignoreNullFields=False, **_TIMESTAMP_OPTIONS)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path, mode="FAILFAST")
