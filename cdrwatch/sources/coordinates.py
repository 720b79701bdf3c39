"""Read and parse headerless coordinate files with one `latitude,longitude` pair per line."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, split

from cdrwatch.functions.numbers import is_finite_sql, parse_decimal
from cdrwatch.sources.lines import read_line_files


def read_coordinate_files(
    spark: SparkSession, pool_paths: Mapping[str, str]
) -> DataFrame:
    """Read one file per named pool as `pool, line_no, line_text`, where `line_no` is zero-based."""
    pool_dfs = [
        read_line_files(spark, path).withColumns(
            {"pool": lit(pool), "line_no": expr("int(line_id - 1)")}
        )
        for pool, path in pool_paths.items()
    ]
    return reduce(DataFrame.unionByName, pool_dfs).select(
        "pool", "line_no", "line_text"
    )


def parse_coordinates(lines: DataFrame) -> DataFrame:
    """Replace `line_text` with parsed `lat` and `lon` columns, dropping lines that aren't two finite decimals.

    Leading and trailing spaces around each number are ignored.
    """
    return (
        lines.withColumn("_parts", split("line_text", ","))
        .filter("size(_parts) = 2")
        .withColumns(
            {
                "lat": parse_decimal("trim(get(_parts, 0))"),
                "lon": parse_decimal("trim(get(_parts, 1))"),
            }
        )
        .filter(f"{is_finite_sql('lat')} AND {is_finite_sql('lon')}")
        .drop("line_text", "_parts")
    )
