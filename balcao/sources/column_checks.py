"""Validate that every file in a Parquet table contains all the expected columns.

Spark reads a column that is missing from a file as nulls. To detect this, columns default to a sentinel far outside the
range of real values. In a valid file the column statistics rule out the sentinel, so the check only reads the footers.
"""

import re
from collections.abc import Collection
from functools import reduce
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from balcao.schema import require_columns

# SQL literals that indicate a missing column, by data type.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffffabsent column'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.797693134862315E308",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-01-01 00:00:00.000001'",
}


def require_columns_in_every_file(
    spark: SparkSession, path: str, schema: StructType
) -> None:
    """Raise ``SchemaError`` if any file at ``path`` is missing a column. The files are scanned on the executors."""
    df = spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
    df = df.selectExpr("*", "_metadata.file_path AS _file")
    candidate_dfs = []
    for type_name, fields in groupby(
        sorted(schema, key=_get_type_name), key=_get_type_name
    ):
        column_names = [field.name for field in fields]
        if type_name in _MISSING_COLUMN_SENTINELS:
            flagged_df = df.where(
                " OR ".join(
                    f"{name} = {_MISSING_COLUMN_SENTINELS[type_name]}"
                    for name in column_names
                )
            )
        else:
            has_empty_column_sql = " OR ".join(
                f"count({name}) = 0" for name in column_names
            )
            flagged_df = (
                df.groupBy("_file")
                .agg(F.expr(f"{has_empty_column_sql} AS has_empty_column"))
                .where("has_empty_column")
            )
        candidate_dfs.append(flagged_df.select("_file"))
    for (file_path,) in (
        reduce(DataFrame.union, candidate_dfs).distinct().toLocalIterator()
    ):
        partition_columns = re.findall(r"/(\w+)=", file_path)
        require_columns(
            spark.read.parquet(unquote(file_path)).columns + partition_columns,
            schema.names,
            file_path,
        )


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a read schema in which a missing column defaults to its type's sentinel, if the type has one."""
    metadata_by_type = {
        type_name: {"EXISTS_DEFAULT": sentinel, "CURRENT_DEFAULT": sentinel}
        for type_name, sentinel in _MISSING_COLUMN_SENTINELS.items()
    }
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata=metadata_by_type.get(_get_type_name(f))
            )
            for f in schema
        ]
    )


def fail_on_missing_columns(df: DataFrame, optional: Collection[str] = ()) -> DataFrame:
    """Guard required columns so that using a missing one fails the query with the file's path.

    ``df`` must have been read with a ``with_sentinel_defaults`` schema. For types with no sentinel, such as boolean, a
    missing column is indistinguishable from a null value, so both fail.
    """

    def build_guard_sql(field: StructField) -> str:
        sentinel = _MISSING_COLUMN_SENTINELS.get(_get_type_name(field), "NULL")
        raise_error_sql = f"raise_error(concat(_metadata.file_path, ' lacks the column {field.name}'))"
        return f"if({field.name} <=> {sentinel}, {raise_error_sql}, {field.name}) AS {field.name}"

    return df.selectExpr(
        *(build_guard_sql(field) for field in df.schema if field.name not in optional),
        *optional,
    )


def _get_type_name(field: StructField) -> str:
    return field.dataType.simpleString()
