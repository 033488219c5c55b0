"""Roll up category scores into account risk, revenue at risk and recommended actions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, expr, lit

from ebbwatch.functions.numbers import sum_money
from ebbwatch.functions.risk import next_action, risk_score, risk_tier
from ebbwatch.grains import (
    ACCOUNT_KEYS,
    ACCOUNT_WEEK_KEYS,
    LOCATION_KEYS,
    SERIES_KEYS,
    SERIES_WEEK_KEYS,
)
from ebbwatch.operators.purchases import YEAR_DAYS
from ebbwatch.operators.ranking import with_rank
from ebbwatch.settings import DEFAULTS, Settings

ACCOUNT_RISK_COLUMNS = [
    *ACCOUNT_WEEK_KEYS,
    *"""category_count max_category_risk weighted_risk risk_score risk_tier spend_365_all scored_spend
    revenue_at_risk value_band""".split(),
]

FEED_COLUMNS = [
    *SERIES_WEEK_KEYS,
    *"""p_14 risk_tier category_action spend_365 spend_365_all weighted_risk customer_risk_score
    customer_action revenue_at_risk scoring_run_id category_revenue_at_risk customer_ids servicingbranch
    salesrep""".split(),
]


def compute_yearly_spend(sales: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return each series' exact `spend` over the 53 weeks ending on `snapshot_date` (a Monday), inclusive."""
    end_date = lit(snapshot_date).cast("date")
    in_lookback = col("purchase_dt").between(
        date_sub(end_date, YEAR_DAYS - 1), end_date
    )
    return (
        sales.filter(in_lookback)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("amount").alias("spend"))
    )


def with_spend(scores: DataFrame, spend: DataFrame) -> DataFrame:
    """Add yearly spend at the series and account level. Account spend includes unscored series."""
    account_spend = spend.groupBy(*ACCOUNT_KEYS).agg(
        F.sum("spend").alias("account_spend")
    )
    return (
        scores.join(spend, SERIES_KEYS, "left")
        .join(account_spend, ACCOUNT_KEYS, "left")
        .selectExpr(
            *scores.columns,
            "coalesce(CAST(spend AS DOUBLE), 0) AS spend_365",
            "coalesce(CAST(account_spend AS DOUBLE), 0) AS spend_365_all",
        )
    )


def compute_account_risk(scores: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate one snapshot's scores to account level, with risk tier, value tercile and `action`.

    Risk is weighted by category spend. Revenue at risk is that risk multiplied by the account's total spend.
    """
    weighted_risk_expr = "round(coalesce(try_divide(sum(p_14 * spend_365), sum(spend_365)), avg(p_14)), 12)"
    accounts = scores.groupBy(*ACCOUNT_WEEK_KEYS).agg(
        expr("count(*) AS category_count"),
        expr("max(p_14) AS max_category_risk"),
        expr(f"{weighted_risk_expr} AS weighted_risk"),
        expr("max(spend_365_all) AS spend_365_all"),
        sum_money("spend_365").alias("scored_spend"),
    )
    risk = col("weighted_risk")
    return (
        with_value_band(accounts)
        .withColumns(
            {
                "risk_score": risk_score(risk),
                "risk_tier": risk_tier(risk, settings),
                "revenue_at_risk": col("spend_365_all") * risk,
            }
        )
        .selectExpr(*ACCOUNT_RISK_COLUMNS)
        .withColumn("action", next_action("value_band", "risk_tier"))
    )


def with_value_band(accounts: DataFrame) -> DataFrame:
    """Add `value_band`, the account's spend tercile (Low, Mid or High). If there is only one account, it is Low."""
    ranked_df = with_rank(
        accounts, ["spend_365_all", *ACCOUNT_KEYS], "spend_rank", total="accounts"
    )
    tercile_expr = "least(2, 3 * (spend_rank - 1) DIV greatest(accounts - 1, 1))"
    return ranked_df.selectExpr(
        *accounts.columns, f"array('Low', 'Mid', 'High')[{tercile_expr}] AS value_band"
    )


def with_account_risk(
    scores: DataFrame, accounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each score with its risk tier, revenue at risk, account metrics and category action.

    The category action is based on the account's value band and the category's own risk tier.
    """
    account_metrics = accounts.selectExpr(
        *ACCOUNT_KEYS,
        "value_band",
        "weighted_risk",
        "revenue_at_risk",
        "risk_score AS customer_risk_score",
        "action AS customer_action",
    )
    tier = risk_tier(col("p_14"), settings)
    return scores.join(account_metrics, ACCOUNT_KEYS, "left").withColumns(
        {
            "risk_tier": tier,
            "category_action": next_action("value_band", tier),
            "category_revenue_at_risk": expr("spend_365 * p_14"),
        }
    )


def with_location(scores: DataFrame, location_attrs: DataFrame) -> DataFrame:
    """Add the location's customer group, IDs, branch and sales rep. Missing IDs, branches and reps become empty strings."""
    contact_cols = ["customer_ids", "servicingbranch", "salesrep"]
    joined_df = scores.drop("customer_group").join(
        location_attrs.select(*LOCATION_KEYS, "customer_group", *contact_cols),
        LOCATION_KEYS,
        "left",
    )
    return joined_df.fillna("", contact_cols)
