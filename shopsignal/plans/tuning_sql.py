"""DuckDB reference queries for the parts of ``tuning`` that can be expressed in plain SQL."""

from shopsignal.operators.features import PAIR_FEATURES
from shopsignal.plans.datasets_sql import AFFINITY_PAIR_DATASET

PAIR_FEATURE_ANOVA = f"""
WITH cells AS (
    SELECT label, unnest({list(PAIR_FEATURES)}) AS feature, unnest([{", ".join(PAIR_FEATURES)}]::DOUBLE[]) AS value
    FROM ({AFFINITY_PAIR_DATASET})
), centered AS (
    SELECT *, value - avg(value) OVER class AS gap, min(value) OVER class < max(value) OVER class AS varies
    FROM cells WINDOW class AS (PARTITION BY feature, label)
)
SELECT feature, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    avg(value) FILTER (label = 1) AS positive_mean, avg(value) FILTER (label = 0) AS negative_mean,
    avg(value) FILTER (label IS NULL) AS score_mean,
    positives * negatives * (positive_mean - negative_mean) ** 2 / (positives + negatives) * (positives + negatives - 2)
        / sum(gap * gap) FILTER (label IS NOT NULL AND varies) AS f_value
FROM unnest({list(PAIR_FEATURES)}) AS features(feature) LEFT JOIN centered USING (feature)
GROUP BY feature
"""
