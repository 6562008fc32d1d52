"""DataFrame helpers that take SQL expression strings."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

from donorkeep.functions.literals import nested_literal


def aggregate_by(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the aggregate expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark plans this as a window group limit before and after the shuffle, so even a heavily skewed key
    shuffles only one row per input partition.
    """
    ranked = df.selectExpr(
        "*", f"row_number() over (partition by {key} order by {order_by}) as _row_no"
    )
    return ranked.filter("_row_no = 1").drop("_row_no")


def aggregate_scalar(df: DataFrame, agg_expr: str):
    """Compute one aggregate over all rows and return its value."""
    return df.selectExpr(agg_expr).collect()[0][0]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame,
    id_cols: Iterable[str],
    values: dict[str, str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``values`` to long format: ``id_cols``, each label in ``name_col`` and its value in ``value_col``."""
    pairs = ", ".join(
        f"'{label}', {expression}" for label, expression in values.items()
    )
    return df.selectExpr(
        *id_cols, f"stack({len(values)}, {pairs}) as ({name_col}, {value_col})"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.sql(
        f"select inline({nested_literal(records, ArrayType(schema).simpleString())})"
    )


def listed(names: Iterable[str]) -> str:
    return ", ".join(names)
