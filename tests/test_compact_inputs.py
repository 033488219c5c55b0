"""Tests for the compact feature encoding sent to Python for tree scoring and evaluation. The data is synthetic."""

import re
from ebbwatch.model.encoder import Encoder, Feature
from ebbwatch.model.trees import build_input_batch
from ebbwatch.sources.scratch import literal_frame

ENCODER = Encoder((Feature("mgrl1", "B", ("A", "B", "C")), Feature("x", 2.0)))
ROWS = [(1, "A", 1.0, 0), (2, None, None, 1), (3, "UNSEEN", 3.0, 0), (4, "C", 4.0, 0)]
SCHEMA = "id int, mgrl1 string, x double, label int"


def test_compact_category_index_expands_to_full_encoding(spark):
    df = literal_frame(spark, ROWS, SCHEMA)
    compact, encoded = (
        df.select(ENCODER.compact(df), ENCODER.encode(df)).toArrow().columns
    )
    assert compact.to_pylist() == [[1, 1], [2, 2], [3, 0], [4, 3]]
    assert (
        build_input_batch(compact.combine_chunks(), ENCODER.level_numbers).T.tolist()
        == encoded.to_pylist()
    )
