"""Kaplan-Meier estimates of how long customers keep buying a category.

Labels take six months to mature and do not cover series whose entire account churned. Survival curves include
those series: each is at risk for as long as it was observed, and is then right-censored.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, product

from ebbwatch.grains import SERIES_KEYS
from ebbwatch.operators.purchases import PARTITION_BY_ACCOUNT, PARTITION_BY_SERIES
from ebbwatch.settings import DEFAULTS, Settings


def compute_lifetimes(
    purchase_days: DataFrame, panel_end: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute `duration_days` since first purchase and `is_lost` for each series from its distinct purchase days.

    A series lapses the first time it goes `outcome_days` without a purchase, even if it buys again later. It is lost
    if its account bought something else in that period, and censored otherwise. A series that has not lapsed by
    `panel_end` is censored on that date. Purchases after `panel_end` or without a business unit are excluded.
    """
    # Sort descending so that the account's later purchase days form an expanding window frame.
    later_days_window = f"{PARTITION_BY_ACCOUNT} ORDER BY unix_date(purchase_dt) DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    lapse_condition = f"silent_until <= DATE'{panel_end}' AND (next_dt IS NULL OR next_dt > silent_until)"
    lapse_struct = (
        "struct(silent_until AS day, account_next_dt <= silent_until AS is_loss)"
    )
    return (
        purchase_days.filter(
            f"business_unit IS NOT NULL AND purchase_dt <= DATE'{panel_end}'"
        )
        .selectExpr(
            "*", f"min(purchase_dt) OVER ({later_days_window}) AS account_next_dt"
        )
        .selectExpr(
            "*",
            f"lead(purchase_dt) OVER ({PARTITION_BY_SERIES} ORDER BY purchase_dt) AS next_dt",
            f"purchase_dt + {settings.outcome_days} AS silent_until",
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            expr("min(purchase_dt) AS start_dt"),
            expr(f"min(if({lapse_condition}, {lapse_struct}, NULL)) AS lapse"),
        )
        .selectExpr(
            *SERIES_KEYS,
            "start_dt",
            f"datediff(coalesce(lapse.day, DATE'{panel_end}'), start_dt) AS duration_days",
            "lapse.is_loss IS TRUE AS is_lost",
        )
    )


def compute_survival_curves(
    lifetimes: DataFrame, group_col: str = "category"
) -> DataFrame:
    """Compute at-risk, lost and censored counts and the survival probability for each group and duration.

    Takes the output of `compute_lifetimes`. Series censored on the day of a loss still count as at risk on that day.
    Counts are aggregated first, so each window partition has one row per duration regardless of the number of series.
    """
    desc_window, asc_window = (
        Window.partitionBy(group_col).orderBy(sort_fn("duration_days"))
        for sort_fn in (desc, asc)
    )
    return (
        lifetimes.groupBy(group_col, "duration_days")
        .agg(
            expr("count_if(is_lost) AS lost"), expr("count_if(NOT is_lost) AS censored")
        )
        .withColumn("at_risk", F.sum(col("lost") + col("censored")).over(desc_window))
        .withColumn(
            "survival", product(1 - col("lost") / col("at_risk")).over(asc_window)
        )
        .select(group_col, "duration_days", "at_risk", "lost", "censored", "survival")
    )
