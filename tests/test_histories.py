"""Tests for expanding each series' history into weekly panel rows, using synthetic sales."""

import re
from datetime import date

from ebbwatch.operators.features import CATEGORY_PANEL_COLUMNS
from tests.builders import add_days, make_panels, make_sale, values
from tests.shuffles import physical_plan, session_without_broadcasts

MONDAY = date(2024, 2, 5)


def test_no_sort_or_join_after_explode_and_constant_spend_has_zero_volatility(spark):
    sales = [
        make_sale(add_days(MONDAY, -7 * weeks), "1234.5678") for weeks in range(30)
    ]
    panel_df = make_panels(
        session_without_broadcasts(spark), sales, MONDAY
    ).labelled_categories()
    plan = physical_plan(panel_df.select(*CATEGORY_PANEL_COLUMNS, "label"))
    downstream_plan, explode_node, _ = plan.partition("Generate explode(sequence(0")
    assert explode_node and not re.search("Sort|Window|Join", downstream_plan)
    assert values(panel_df, "count(*)", "max(spend_volatility_6m_all)") == [(30, 0.0)]
