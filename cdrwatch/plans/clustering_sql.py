"""DuckDB reference SQL for the k-means queries that start from fixed initial centres."""

from cdrwatch.plans.common_sql import (
    ERROR_EXPR,
    RECORDS_CTE,
    assign_clusters_cte,
    centres_subquery,
)


def _update_centres_cte(name: str, centres: str, assignments: str) -> str:
    return f"""
{name} AS MATERIALIZED (
    SELECT cluster_no, coalesce(avg(total), centre_total) AS centre_total,
           coalesce(avg(utc_hour), centre_hour) AS centre_hour
    FROM {centres} c LEFT JOIN {assignments} USING (cluster_no)
    GROUP BY cluster_no, c.centre_total, c.centre_hour
)"""


def _trim_cutoff_cte(name: str, assignments: str) -> str:
    return f"""
{name} AS MATERIALIZED (
    SELECT max(error) AS cut
    FROM (SELECT error FROM {assignments} QUALIFY row_number() OVER (ORDER BY error) <= (99 * count(*) OVER () + 99) // 100)
)"""


_INITIAL_CTES = f"{RECORDS_CTE}, points AS MATERIALIZED (SELECT total, utc_hour FROM records), centres_0 AS {centres_subquery('v1')}"


def _iteration_ctes(n: int) -> str:
    assignments_cte = assign_clusters_cte(f"members_{n}", "points", f"centres_{n}")
    return ",".join(
        [
            assignments_cte,
            _update_centres_cte(f"centres_{n + 1}", f"centres_{n}", f"members_{n}"),
        ]
    )


KMEANS_REFINE = f"""
WITH {_INITIAL_CTES}, {",".join(_iteration_ctes(n) for n in range(10))},
{assign_clusters_cte("members", "points", "centres_10")}
SELECT cluster_no, centre_total, centre_hour, count(error) AS n_records,
       coalesce(sum(error), 0) AS cost, coalesce(max(error), 0) AS max_error
FROM centres_10 LEFT JOIN members USING (cluster_no) GROUP BY ALL
"""


def _trimmed_iteration_ctes(n: int) -> str:
    inliers = f"(SELECT * FROM members_{n}, cut_{n} WHERE error <= cut)"
    ctes = [
        assign_clusters_cte(f"members_{n}", "points", f"centres_{n}"),
        _trim_cutoff_cte(f"cut_{n}", f"members_{n}"),
    ]
    return ",".join(
        [*ctes, _update_centres_cte(f"centres_{n + 1}", f"centres_{n}", inliers)]
    )


KMEANS_TRIMMED = f"""
WITH {_INITIAL_CTES}, {",".join(_trimmed_iteration_ctes(n) for n in range(6))}
SELECT cluster_no, centre_total, centre_hour, count(*) FILTER (error <= cut) AS n_kept,
       count(*) FILTER (error > cut) AS n_trimmed, cut AS threshold
FROM centres_5 LEFT JOIN members_5 USING (cluster_no), cut_5 GROUP BY ALL
"""

KMEANS_PER_DISTRICT = f"""
WITH RECURSIVE {RECORDS_CTE},
points AS MATERIALIZED (
    SELECT record_id, district, total, utc_hour FROM records JOIN grid_squares USING (square_id)
    WHERE district IS NOT NULL
),
history AS (
    SELECT 0 AS iteration, district, cluster_no, centre_total::DOUBLE AS centre_total,
           centre_hour::DOUBLE AS centre_hour, true AS moved
    FROM (SELECT DISTINCT district FROM points),
         (VALUES (0, 50, 3), (1, 400, 12), (2, 1200, 15), (3, 3000, 18)) starts(cluster_no, centre_total, centre_hour)
    UNION ALL
    SELECT iteration + 1, district, cluster_no, coalesce(mean_total, centre_total), coalesce(mean_hour, centre_hour),
           bool_or(coalesce(mean_total != centre_total OR mean_hour != centre_hour, false)) OVER (PARTITION BY district)
    FROM history LEFT JOIN (
        SELECT district, cluster_no, avg(total) AS mean_total, avg(utc_hour) AS mean_hour
        FROM (SELECT record_id, district, total, utc_hour, min([{ERROR_EXPR}, cluster_no])[2]::INT AS cluster_no
              FROM points JOIN history USING (district) GROUP BY record_id, district, total, utc_hour)
        GROUP BY ALL
    ) USING (district, cluster_no)
    WHERE moved AND iteration < 100
),
centres AS (SELECT * FROM history QUALIFY iteration = max(iteration) OVER (PARTITION BY district)),
members AS (
    SELECT district, cluster_no, {ERROR_EXPR} AS error FROM points JOIN centres USING (district)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY error, cluster_no) = 1
)
SELECT district, cluster_no, centre_total, centre_hour, count(error) AS n_records, coalesce(sum(error), 0) AS cost,
       max(max(error)) OVER (PARTITION BY district) AS threshold
FROM centres LEFT JOIN members USING (district, cluster_no) GROUP BY district, cluster_no, centre_total, centre_hour
"""
