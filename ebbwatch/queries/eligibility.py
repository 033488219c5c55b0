"""Queries for eligibility rules, labels and rejected series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.grains import ACCOUNT_WEEK_KEYS, SERIES_WEEK_KEYS
from ebbwatch.operators import labels, purchases, reports
from ebbwatch.plans.labels import label_panels
from ebbwatch.queries.extract import AS_OF, Extract

CATEGORY_LABEL_COLUMNS = [
    *SERIES_WEEK_KEYS,
    "train_eligible",
    "score_eligible",
    *labels.OUTCOME_COLUMNS,
]
ACCOUNT_LABEL_COLUMNS = [
    *ACCOUNT_WEEK_KEYS,
    *labels.ELIGIBILITY_COLUMNS,
    "account_future_days",
    "label",
]


def eligibility_gates(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return training and scoring eligibility per series and week, with the reasons for ineligibility."""
    return (
        Extract(spark, folder, as_of)
        .panels.categories()
        .selectExpr(*SERIES_WEEK_KEYS, *labels.ELIGIBILITY_COLUMNS)
    )


def category_labels(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Run the label job and return, per series and week, whether an active account stopped buying the category."""
    extract = Extract(spark, folder, as_of)
    panels = extract.panels.materialized()
    purchase_days_df = purchases.purchase_days(panels.weekly)
    tables = label_panels(
        extract.scratch_run(), panels.categories(), panels.accounts(), purchase_days_df
    )
    return tables["labelled_categories"].selectExpr(*CATEGORY_LABEL_COLUMNS)


def account_labels(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return, per account and week, the eligibility flags and whether the account later stopped buying entirely."""
    return (
        Extract(spark, folder, as_of)
        .panels.materialized()
        .labelled_accounts()
        .selectExpr(*ACCOUNT_LABEL_COLUMNS)
    )


def gate_funnel(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count the panel rows that pass each training eligibility rule, have a label, and can be scored this week."""
    extract = Extract(spark, folder, as_of)
    return labels.build_eligibility_funnel(
        extract.panels.materialized().labelled_categories(), extract.monday
    )


def reject_log(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the series excluded from this week's scoring, with the reject reason and underlying values."""
    return labels.select_rejects(Extract(spark, folder, as_of).this_week)


def reject_reasons(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count the series excluded from this week's scoring by combination of failed eligibility rules."""
    return reports.count_reject_reasons(reject_log(spark, folder, as_of))


def overdue_categories(
    spark: SparkSession, folder: str, as_of: date = AS_OF, count: int = 100
) -> DataFrame:
    """Return the scorable series most overdue relative to their own purchase cycle, as a rule-based call list."""
    return reports.select_most_overdue(Extract(spark, folder, as_of).this_week, count)


def dormant_categories(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the series with no purchases in the last three months."""
    return reports.filter_dormant(Extract(spark, folder, as_of).this_week)
