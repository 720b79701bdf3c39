"""Column expressions and DataFrame helpers shared by the operators. All of them execute in the JVM."""

import json
import string
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
)
from pyspark.sql.types import ArrayType, StructType

from cdrwatch.functions.sql import quote_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its exact name, quoted so that dots are not parsed as nested field access."""
    return col(*quote_columns([name]))


def sanitize_text(name: str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8, so that any worker can decode the column."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def words(text: Column) -> Column:
    """Tokenise text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(text: Column) -> Column:
    """Hash text of any length to a 16-byte key, so that the number of keys bounds their total size."""
    return unhex(substring(sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a higher-order function."""
    return transform(array(value), body)[0]


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `temp_columns` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_columns(rows: DataFrame, *added_names: str) -> DataFrame:
    """Flatten the `row` struct and append the `added_names` columns, which replace input columns of the same name."""
    replaced_names = {name.lower() for name in added_names}
    retained_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced_names
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in retained_names),
        *map(column, added_names)
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct only once."""
    packed_df = pack_columns(rows, result=struct_col)
    return unpack_columns(
        packed_df.select("row", "result.*"), *packed_df.schema["result"].dataType.names
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it needs no Arrow or Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )
