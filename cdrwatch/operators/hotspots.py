"""Group anomalies that are adjacent in space and time into hotspots."""

from pyspark.sql import DataFrame

from cdrwatch.functions.clock import floor_time_sql
from cdrwatch.functions.sql import aliased_columns
from cdrwatch.operators.regions import label_regions
from cdrwatch.schema import SLOT_MS
from cdrwatch.sources.scratch import materialise

# Including its overlap, a tile contains at most 33 * 33 * 257 cells.
TILE_SHAPE = {"x": 32, "y": 32, "slot": 256}


def find_hotspots(scored_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return one summary row per connected component of anomalous records.

    Records are adjacent if they differ by at most 1 in each of grid column, grid row and 10-minute slot.
    They are pre-aggregated into cells, so the work per task is bounded even if locations are skewed.
    `hotspot_id` is the lowest record id in the component.
    """
    slot_stats_df = materialise(
        scored_df.filter("is_anomaly")
        .groupBy(
            "square_id",
            *aliased_columns(
                slot=f"{floor_time_sql('time_ms', SLOT_MS)} div {SLOT_MS}"
            ),
        )
        .agg(
            *aliased_columns(
                first_record_id="min(record_id)",
                n_records="count(*)",
                first_ms="min(time_ms)",
                last_ms="max(time_ms)",
                max_error="max(error)",
            )
        )
        .join(
            grid_df.selectExpr(
                "square_id", "bigint(grid_x) AS x", "bigint(grid_y) AS y"
            ),
            "square_id",
        )
    )
    cells_df = slot_stats_df.groupBy(*TILE_SHAPE).agg(
        *aliased_columns(node="min(first_record_id)")
    )
    return (
        slot_stats_df.join(label_regions(cells_df, TILE_SHAPE), list(TILE_SHAPE))
        .groupBy("region")
        .agg(
            *aliased_columns(
                hotspot_id="min(first_record_id)",
                n_records="sum(n_records)",
                n_squares="count(DISTINCT square_id)",
                first_ms="min(first_ms)",
                last_ms="max(last_ms)",
                max_error="max(max_error)",
            )
        )
        .drop("region")
    )
