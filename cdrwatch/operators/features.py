"""Record cleaning and feature extraction for the detectors. All transformations also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from cdrwatch.functions.activity import total_activity
from cdrwatch.functions.clock import utc_date, utc_hour
from cdrwatch.functions.numbers import is_finite_sql
from cdrwatch.functions.sql import list_sql
from cdrwatch.schema import ACTIVITIES, FIELDS, POINT_FEATURES

# The array length of each feature, or None for a scalar feature.
FeatureWidths = Sequence[int | None]


def fill_missing(records: DataFrame) -> DataFrame:
    """Fill null square, country and activity values with 0. Null timestamps are left unchanged."""
    return records.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in FIELDS if name != "time_ms"}
    )


def filter_usable_records(records: DataFrame) -> DataFrame:
    """Keep typed records that have a timestamp and no NaN or infinite activity, and fill the remaining nulls."""
    all_finite = " AND ".join(
        is_finite_sql(f"coalesce({name}, 0)") for name in ACTIVITIES
    )
    return fill_missing(records.filter(f"time_ms IS NOT NULL AND {all_finite}"))


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Keep parsed lines or messages that have no rejection reason, and fill their null fields."""
    return fill_missing(parsed_df.filter("reason IS NULL").drop("reason", "n_fields"))


def with_point_features(records: DataFrame) -> DataFrame:
    """Add the unscaled detector features `total` and `utc_hour`, plus `utc_date`. Nulls must already be filled."""
    return records.withColumns(
        {"total": total_activity(), "utc_hour": utc_hour(), "utc_date": utc_date()}
    )


def infer_feature_widths(df: DataFrame, features: Sequence[str]) -> FeatureWidths:
    """Infer each array feature's width as its most common length, shortest on ties. Only array features are scanned."""
    data_types = [field.dataType for field in df.selectExpr(*features).schema]
    width_exprs = [
        (
            f"coalesce(mode(nullif(array_size({feature}), 0), true), 1)"
            if isinstance(data_type, ArrayType)
            else "NULL"
        )
        for feature, data_type in zip(features, data_types)
    ]
    return (
        (None,) * len(features)
        if set(width_exprs) == {"NULL"}
        else tuple(df.selectExpr(*width_exprs).first())
    )


def flatten_features_sql(
    features: Sequence[str], widths: FeatureWidths | None
) -> list[str]:
    """Return one SQL expression per scalar feature or array element. Null or wrong-length arrays yield nulls."""
    return [
        (
            feature
            if width is None
            else f"IF(array_size({feature}) = {width}, double({feature}[{i}]), NULL)"
        )
        for feature, width in zip(features, widths or [None] * len(features))
        for i in range(width or 1)
    ]


def flattened_feature_names(
    features: Sequence[str], widths: FeatureWidths
) -> list[str]:
    """Return a column name for each expression from `flatten_features_sql`."""
    return [
        feature if width is None else f"{feature}_{i}"
        for feature, width in zip(features, widths)
        for i in range(width or 1)
    ]


def feature_array(features: Sequence[str] = POINT_FEATURES) -> Column:
    """Combine the features, given as column names or SQL expressions, into one array of doubles."""
    return expr(f"array({list_sql(f'double({feature})' for feature in features)})")


def with_feature_vector(
    df: DataFrame, features: Sequence[str] = POINT_FEATURES
) -> DataFrame:
    """Add the `features` vector column expected by `spark.ml` estimators."""
    return df.withColumn("features", array_to_vector(feature_array(features)))
