"""A registry of named distance models, stored in two tables, with point-in-time model selection."""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, lit

from cdrwatch.functions.sql import list_sql
from cdrwatch.operators.distance import DistanceModel, score_by_model
from cdrwatch.sources.scratch import collect_bounded

MAX_REGISTRY_ROWS = 1_000_000


@dataclass(frozen=True)
class Registry:
    """Models by name, and the time in epoch microseconds at which each becomes active for live scoring."""

    models: dict[str, DistanceModel]
    valid_from: dict[str, int]

    @classmethod
    def load(cls, models: DataFrame, centres: DataFrame) -> "Registry":
        """Read `model_name, valid_from, threshold` and `model_name, cluster_no, centre_total, centre_hour`."""
        metadata = models.selectExpr(
            "model_name", "unix_micros(valid_from) AS valid_from", "threshold"
        )
        rows = collect_bounded(
            metadata.unionByName(centres, allowMissingColumns=True),
            MAX_REGISTRY_ROWS,
            "centres",
        )
        centres_by_model = defaultdict(list)
        for row in rows:
            if row.cluster_no is not None:
                centres_by_model[row.model_name].append(
                    (row.cluster_no, row.centre_total, row.centre_hour)
                )

        registry = cls({}, {})
        for row in rows:
            if row.cluster_no is None and row.model_name in centres_by_model:
                model_centres = np.array(sorted(centres_by_model[row.model_name]))
                model = DistanceModel(
                    model_centres[:, 1:],
                    model_centres[:, 0].astype(np.int32),
                    row.threshold,
                )
                registry.models[row.model_name], registry.valid_from[row.model_name] = (
                    model,
                    row.valid_from,
                )
        return registry

    def __getitem__(self, name: str) -> DistanceModel:
        if name not in self.models:
            raise KeyError(f"No model {name!r} among {sorted(self.models)}")
        return self.models[name]

    def newest_first(self) -> list[str]:
        """Return the model names sorted by `valid_from` and then by name, both descending."""
        return sorted(
            self.models, key=lambda name: (self.valid_from[name], name), reverse=True
        )

    def score_in_force(
        self, points: DataFrame, timestamp_col: str = "arrived_at"
    ) -> DataFrame:
        """Score each row with the latest model valid as of `timestamp_col`, breaking ties by greatest name.

        Adds `model_name` and the scoring columns, all of which are null for rows that predate the first model.
        """
        sorted_names = self.newest_first()
        model_no_exprs = [
            f"IF(unix_micros({timestamp_col}) >= {self.valid_from[name]}L, {model_no}, NULL)"
            for model_no, name in enumerate(sorted_names)
        ]
        assigned = points.withColumn(
            "_model_no", expr(f"coalesce({list_sql([*model_no_exprs, 'int(NULL)'])})")
        )
        scored = score_by_model(
            assigned,
            dict(enumerate(self.models[name] for name in sorted_names)),
            "_model_no",
        )
        names_array = lit(sorted_names).cast("array<string>")
        return scored.withColumn("model_name", get(names_array, "_model_no")).drop(
            "_model_no"
        )
