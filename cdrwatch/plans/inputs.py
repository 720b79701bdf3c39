"""Input tables, models and options shared by the named queries."""

import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from cdrwatch.operators.distance import DistanceModel
from cdrwatch.operators.features import filter_usable_records, with_point_features
from cdrwatch.operators.forest import ForestModel, build_forest_model
from cdrwatch.operators.registry import Registry
from cdrwatch.operators.trees import NodeForest
from cdrwatch.sources.results import deduplicate_results
from cdrwatch.sources.warehouse import Warehouse
from cdrwatch.streaming.scoring import messages_to_points

# Defaults for the named queries; override them with `spark.cdrwatch.<option>` in the session config. Holdout
# evaluations train on the records before `holdout_start` and test on the rest.
DEFAULT_OPTIONS = {"model": "v1", "candidate": "v2", "holdout_start": "2024-03-25"}


def option_key(name: str) -> str:
    return f"spark.cdrwatch.{name}"


def parse_utc_time(text: str) -> datetime.datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.datetime.fromisoformat(text)
    return parsed.replace(tzinfo=parsed.tzinfo or datetime.UTC)


class Inputs(Warehouse):
    """Warehouse tables with helpers for common preprocessing steps."""

    def load_registry(self) -> Registry:
        return Registry.load(self.table("kmeans_models"), self.table("model_centres"))

    @cached_property
    def registry(self) -> Registry:
        return self.load_registry()

    def option(self, name: str) -> str:
        return self.spark.conf.get(option_key(name), DEFAULT_OPTIONS[name])

    @property
    def model(self) -> DistanceModel:
        return self.registry[self.option("model")]

    @property
    def candidate(self) -> DistanceModel:
        return self.registry[self.option("candidate")]

    @property
    def holdout_start_ms(self) -> int:
        return round(parse_utc_time(self.option("holdout_start")).timestamp() * 1000)

    def forest(self) -> ForestModel | NodeForest:
        return build_forest_model(self.table("forest_nodes"))

    def records(self) -> DataFrame:
        """Return the archive's usable records with nulls filled."""
        return filter_usable_records(self.table("cdr_records"))

    def points(self) -> DataFrame:
        """Return the archive's usable records with the point feature columns added."""
        return with_point_features(self.records())

    def holdout(self) -> tuple[DataFrame, DataFrame]:
        """Split the archive's points into training and holdout sets at the holdout start time."""
        points = self.points()
        start_ms = self.holdout_start_ms
        return points.filter(f"time_ms < {start_ms}"), points.filter(
            f"time_ms >= {start_ms}"
        )

    def scored(self) -> DataFrame:
        """Score the archive's usable records with the production model."""
        return self.model.score(self.points())

    def live_scored(self) -> DataFrame:
        """Batch-score the live topic's valid messages with the production model."""
        return self.model.score(messages_to_points(self.table("cdr_messages")))

    def results(self) -> DataFrame:
        """Return the published results, decoded and deduplicated."""
        return deduplicate_results(self.table("result_messages"))
