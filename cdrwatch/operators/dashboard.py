"""Dashboard datasets: the activity table, map markers and placeholder positions."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cdrwatch.functions.activity import channel_totals
from cdrwatch.functions.clock import format_hour_minute
from cdrwatch.functions.draws import quasi_random_index
from cdrwatch.functions.messages import HIGHLIGHT_COLOR, geojson_point, marker_color
from cdrwatch.functions.numbers import is_finite_sql, round_significant
from cdrwatch.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from cdrwatch.schema import DEFAULT_SEED
from cdrwatch.sources.scratch import collect_bounded, create_local_df

# The map shows the whole country for the first WIDE_MESSAGES messages, then only the city.
WIDE_POOL, CITY_POOL = "wide", "city"
WIDE_MESSAGES = 39


def build_activity_table(results: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add `clock`, `highlight`, and the `sms`, `calls` and `internet` totals rounded to three significant digits."""
    return results.withColumns(channel_totals()).withColumns(
        {
            "clock": format_hour_minute("time_ms", time_zone),
            **{
                channel: round_significant(channel)
                for channel in ("sms", "calls", "internet")
            },
            "highlight": expr(f"IF(is_anomaly, '{HIGHLIGHT_COLOR}', NULL)"),
        }
    )


def build_geojson_features(
    scored_df: DataFrame, grid: DataFrame, key_col: str = "result_id"
) -> DataFrame:
    """Build a GeoJSON `feature` at each row's grid square, dropping rows whose square has no valid coordinates."""
    positions = grid.filter(
        f"{is_finite_sql('lat')} AND {is_finite_sql('lon')}"
    ).select("square_id", "lat", "lon")
    return (
        join_lookup(
            scored_df.select(key_col, "square_id", "is_anomaly"),
            positions,
            ["square_id"],
        )
        .withColumn("color", marker_color())
        .withColumn("feature", geojson_point(key_col, "color"))
        .select(key_col, "square_id", "lat", "lon", "color", "feature")
    )


@dataclass(frozen=True)
class Placeholders:
    """Placeholder map positions for networks whose real grid square locations must not be shown."""

    positions: DataFrame
    pool_sizes: Counter

    @classmethod
    def load(cls, coordinates: DataFrame) -> "Placeholders":
        """Collect `pool, line_no, lat, lon` once and assign consecutive indices to the positions in each pool."""
        rows = collect_bounded(
            coordinates.select("pool", "line_no", "lat", "lon"),
            MAX_BROADCAST_ROWS,
            "positions",
        )
        positions, pool_sizes = [], Counter()
        for pool, _, lat, lon in sorted(rows):
            positions.append((pool, pool_sizes[pool], lat, lon))
            pool_sizes[pool] += 1
        schema = "pool string, _choice bigint, lat double, lon double"
        return cls(
            create_local_df(coordinates.sparkSession, positions, schema), pool_sizes
        )

    def locate(self, df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Add `pool` based on `seq`, plus a `lat` and `lon` that are deterministic for each square and pool."""
        is_wide = f"seq < {WIDE_MESSAGES}"
        pool_size = f"greatest(IF({is_wide}, {self.pool_sizes[WIDE_POOL]}, {self.pool_sizes[CITY_POOL]}), 1)"
        return (
            df.withColumn("pool", expr(f"IF({is_wide}, '{WIDE_POOL}', '{CITY_POOL}')"))
            .withColumn(
                "_choice",
                quasi_random_index(
                    "coalesce(square_id, 0)", pool_size, seed, "position"
                ),
            )
            .join(broadcast(self.positions), ["pool", "_choice"], "left")
            .select(*df.columns, "pool", "lat", "lon")
        )
