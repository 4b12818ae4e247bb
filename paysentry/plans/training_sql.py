"""DuckDB reference queries for the training jobs that do not fit a classifier."""

from paysentry.plans.shared_sql import HAS_NUMERIC_FEATURES, unpivot_categories_sql
from paysentry.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

_VALUE_COUNTS = f"""(
    SELECT feature, category, count(*) AS row_count
    FROM {unpivot_categories_sql("labeled_payments")} WHERE category IS NOT NULL GROUP BY ALL
)"""

INDEX_CATEGORIES = f"""
SELECT feature,
       (row_number() OVER (PARTITION BY feature ORDER BY row_count DESC, category) - 1)::INT
           AS category_index,
       category, row_count
FROM {_VALUE_COUNTS}
UNION ALL
SELECT feature, count(DISTINCT category)::INT, NULL, count(*) FILTER (category IS NULL)
FROM {unpivot_categories_sql("labeled_payments")} GROUP BY feature
"""

ASSEMBLE_FEATURE_VECTORS = f"""
WITH layout AS (
    SELECT feature, category, 5 + row_number() OVER (
        ORDER BY list_position({list(CATEGORICAL_FEATURES)}, feature), row_count DESC, category) AS slot
    FROM {_VALUE_COUNTS}
), complete AS (SELECT * FROM payments WHERE {HAS_NUMERIC_FEATURES}),
entries AS (
    SELECT arrival_seq, unnest(range(6)) AS slot, unnest([{", ".join(NUMERIC_FEATURES)}]) AS value
    FROM complete
    UNION ALL
    SELECT arrival_seq, slot, 1
    FROM {unpivot_categories_sql("complete")} JOIN layout USING (feature, category)
)
SELECT arrival_seq, (SELECT 6 + count(*) FROM layout)::INT AS vector_size,
       coalesce(list(slot::INT ORDER BY slot) FILTER (value <> 0), []) AS slots,
       coalesce(list(value ORDER BY slot) FILTER (value <> 0), []) AS slot_values
FROM entries GROUP BY arrival_seq
"""
