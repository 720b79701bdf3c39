"""DuckDB reference SQL for the queries that use the stored forest."""

from cdrwatch.plans.common_sql import (
    RECORDS_CTE,
    SCORED_RECORDS_CTE,
    forest_predict_cte,
    traverse_trees_cte,
)

FOREST_PREDICT = f"""
WITH RECURSIVE {RECORDS_CTE}, {forest_predict_cte("classified", "records")}
SELECT record_id, votes_0, score, prediction FROM classified
"""

COUNT_BY_CLASS = f"""
WITH RECURSIVE {RECORDS_CTE}, {forest_predict_cte("classified", "records")}
SELECT utc_date, prediction, count(*) AS n_records, (sum(count(*)) OVER (PARTITION BY utc_date))::BIGINT AS n_scored,
       n_records / n_scored AS share
FROM classified GROUP BY utc_date, prediction
"""

DETECTOR_AGREEMENT = f"""
WITH RECURSIVE {SCORED_RECORDS_CTE}, {forest_predict_cte("classified", "scored")}
SELECT utc_hour, count(*) AS n_records,
       count(*) FILTER (is_anomaly AND prediction = 0) AS n_both,
       count(*) FILTER (is_anomaly AND prediction = 1) AS n_distance_only,
       count(*) FILTER (NOT is_anomaly AND prediction = 0) AS n_forest_only,
       count(*) FILTER (NOT is_anomaly AND prediction = 1) AS n_neither
FROM classified GROUP BY utc_hour
"""

# Compares terminal-node vectors pairwise, following the definition of proximity directly.
FOREST_PROXIMITY_OUTLIERS = f"""
WITH RECURSIVE {RECORDS_CTE}, {traverse_trees_cte("ends", "records")},
placed AS MATERIALIZED (
    SELECT record_id, min(record_id) OVER (PARTITION BY nodes) AS kind, nodes
    FROM records JOIN (SELECT total, utc_hour, list(node_no ORDER BY tree_no) AS nodes FROM ends GROUP BY ALL)
    USING (total, utc_hour)
),
kinds AS MATERIALIZED (
    SELECT kind, n, len(nodes) AS n_trees, unnest(nodes) AS node_no, generate_subscripts(nodes, 1) AS tree
    FROM (SELECT kind, nodes, count(*) AS n FROM placed GROUP BY ALL)
),
pairs AS (
    SELECT a.kind, a.n_trees, b.kind AS other, b.n, count(*) AS n_same
    FROM kinds a JOIN kinds b USING (tree, node_no) GROUP BY ALL
)
SELECT record_id, shared / (n_trees * n_trees) AS closeness, count(*) OVER () / closeness AS outlier_score,
       rank() OVER (ORDER BY shared) AS place
FROM placed JOIN (SELECT kind, n_trees, sum(n * n_same * n_same) AS shared FROM pairs GROUP BY ALL) USING (kind)
"""
