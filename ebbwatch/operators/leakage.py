"""Measure look-ahead leakage in the standard panel: data that was not yet available on each snapshot date.

Training on leaked rows inflates evaluation metrics. The results show whether training on the point-in-time panel is
worth its cost, and from which snapshot date the standard panel is accurate enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from ebbwatch.grains import SERIES_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators.purchases import join_by_location
from ebbwatch.operators.upkeep import changed_rows

# Features derived from location attributes or a category's fallback cycle. Only these can leak future data.
LOOKAHEAD_FEATURES = (
    "customergroupname_current",
    "creditmax_current",
    "median_cycle_days",
    "ratio_recency_to_cycle",
    "log_ratio",
)


def measure_leakage_by_monday(
    standard_panel: DataFrame,
    point_in_time_panel: DataFrame,
    features: Sequence[str] = LOOKAHEAD_FEATURES,
) -> DataFrame:
    """Count, per snapshot date, how many of the standard panel's `panel_rows` differ from the point-in-time panel.

    `unknown_rows` exist only because of later invoices. `restated_rows` exist in both panels but differ in at least one
    of the `features`, each of which also gets its own count. `leaked_share` is the fraction of rows in either group.

    Only the keys and these features are read. Panels that are already partitioned by location are not shuffled.
    """

    def pack_features(panel: DataFrame, alias: str) -> DataFrame:
        return panel.select(*SERIES_WEEK_KEYS, struct(*features).alias(alias))

    joined = join_by_location(
        pack_features(standard_panel, "before"),
        pack_features(point_in_time_panel, "after"),
        SERIES_WEEK_KEYS,
        "left",
    ).drop(*SERIES_KEYS)
    leakage_counts = (
        changed_rows(joined)
        .groupBy("snapshot_dt")
        .agg(
            expr("count_if(change_type = 'REMOVED') AS unknown_rows"),
            expr("count_if(change_type = 'RESTATED') AS restated_rows"),
            *(
                expr(
                    f"count_if(array_contains(changed_columns, '{name}')) AS {name}_rows"
                )
                for name in features
            ),
        )
    )
    return (
        standard_panel.groupBy("snapshot_dt")
        .agg(expr("count(*) AS panel_rows"))
        .join(leakage_counts, "snapshot_dt", "left")
        .fillna(0)
        .selectExpr("*", "(unknown_rows + restated_rows) / panel_rows AS leaked_share")
    )
