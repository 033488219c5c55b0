"""Tests for the physical plan of the score merge, using synthetic scores."""

from ebbwatch.operators.history import merge_scores
from ebbwatch.sources.scratch import materialize
from tests.builders import make_source, values
from tests.shuffles import physical_plan


def test_merge_scores_sorts_once(spark):
    merged_df = merge_scores(
        materialize(
            make_source(
                spark, "score_log", [{"p_14": 0.9}, {"p_14": 0.2}, {"p_14": 7.0}]
            )
        )
    )
    assert physical_plan(merged_df).count("Sort [") == 1
    assert values(merged_df, "p_14", "rowseq") == [(0.2, 2)]
