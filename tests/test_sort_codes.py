"""Tests for matching scores to panel rows using sort codes instead of sorting on string keys. Scores are synthetic."""

import re
from datetime import date

from ebbwatch.grains import LOCATION_KEYS
from ebbwatch.operators import drift
from ebbwatch.operators.history import merge_scores
from ebbwatch.sources.scratch import materialize
from tests.builders import DEFAULT_SERIES, add_days, make_df, make_source, values
from tests.shuffles import physical_plan, shuffle_keys, session_without_broadcasts
from tests.test_monitored_rows import SCHEMA

# Two Mondays whose sort codes collide.
MONDAYS = [date(2024, 1, 1), add_days(date(2024, 1, 1), 7 << 16)]


def test_rows_are_sorted_by_code_and_matched_by_key_despite_collisions(spark):
    session = session_without_broadcasts(spark)
    log_df = make_source(
        session,
        "score_log",
        [{"snapshot_dt": day, "p_14": i / 2} for i, day in enumerate(MONDAYS)],
    )
    panel_df = make_df(
        session,
        SCHEMA,
        [
            DEFAULT_SERIES | {"snapshot_dt": day, "label": i}
            for i, day in enumerate(MONDAYS)
        ],
    )
    scores_df = merge_scores(materialize(log_df))
    observations_df = drift.build_observations(
        materialize(panel_df), materialize(scores_df), MONDAYS
    )
    assert (
        re.findall(
            r"Sort \[(\w+)#", physical_plan(scores_df) + physical_plan(observations_df)
        )
        == ["sort_code"] * 3
    )
    assert shuffle_keys(observations_df) == [LOCATION_KEYS, LOCATION_KEYS]
    assert values(observations_df, "label", "p_14") == [(0, 0.0), (1, 0.5)]
