"""Test the predefined queries and the corpus pipeline end to end on the test tables."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ebbwatch.llm import queries
from ebbwatch.llm.__main__ import main
from ebbwatch.sources.scratch import materialize
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)


def table(folder: str, name: str) -> list[dict]:
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(tiny_folder) -> list[str]:
    return [row["text"] for row in table(tiny_folder, "documents")]


def test_benchmark_contamination(spark, tiny_folder, texts):
    expected = plain.contamination(
        texts, [tuple(row.values()) for row in table(tiny_folder, "benchmark")]
    )
    assert any(n_hits for _, n_hits, _ in expected)
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(
            queries.benchmark_contamination(spark, tiny_folder)
        )
    ] == [
        (count, n_hits, len(items), sha256(items), 0 < count <= 20 * n_hits)
        for count, n_hits, items in expected
    ]


def test_toxicity_of_held_out_documents(spark, data_folder):
    folder = os.path.join(data_folder, "sf0.01")
    scores_by_id = {
        row["doc_id"]: row
        for row in collect_sorted_by_id(queries.toxicity_scores(spark, folder))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores_by_id.items()
    )
    held_out_labels = [
        row
        for row in table(folder, "labels")
        if scores_by_id[row["doc_id"]]["held_out"]
    ]
    rejection_rates = [
        np.mean(
            [
                scores_by_id[row["doc_id"]]["predicted"]
                for row in held_out_labels
                if row["toxic"] == label
            ]
        )
        for label in (0, 1)
    ]
    assert rejection_rates[0] < 0.05 and rejection_rates[1] > 0.75


def test_url_verdicts(spark, data_folder):
    folder = os.path.join(data_folder, "sf0.01")
    urls = [row["url"] for row in table(folder, "pages")]
    hosts = (plain.url_verdict(url, (), set())[0] for url in urls)
    blocked_hosts = {
        host
        for host in hosts
        if not set(re.split("[.-]", host)).isdisjoint(queries.BLOCKED_KEYWORDS)
    }
    actual = [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(queries.url_verdicts(spark, folder), "page_id")
    ]
    assert blocked_hosts and actual == [
        plain.url_verdict(url, queries.URL_RULES, blocked_hosts) for url in urls
    ]


def test_repeated_passages(spark, tiny_folder, texts):
    results = collect_sorted_by_id(queries.repeated_passages(spark, tiny_folder))
    expected = [
        (len(repeated), len(removed))
        for repeated, removed in plain.find_repeated_words(texts, 50)
    ]
    assert [
        (row["n_repeated_words"], row["n_removed_words"]) for row in results
    ] == expected


def test_personal_data(spark, tiny_folder, texts):
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.personal_data(spark, tiny_folder)),
        strict=True,
    ):
        spans = [":".join(map(str, span)) for span in plain.find_pii_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert list(row.values())[1:] == [*counts, sha256(spans), ",".join(spans), 0]


def test_packed_pieces(spark, tiny_folder, texts):
    tokenizer = Tokenizer.from_file(queries.load_word_tokenizer_config().path)
    expected = []
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, i, 2048 * i, len(piece), zlib.crc32(piece))
            for i, piece in enumerate(pieces)
        ]
    results = queries.packed_pieces(spark, tiny_folder).collect()
    assert sorted(row[:5] for row in results) == expected
    assert (
        len({row.sequence_id for row in results})
        <= 1 + 1.02 * sum(row.length for row in results) / 2048
    )


def test_quality_verdicts(spark, tiny_folder, texts):
    results = collect_sorted_by_id(queries.quality_verdicts(spark, tiny_folder))
    assert all(
        row == row | plain.quality_counts(text)
        for text, row in zip(texts, results, strict=True)
    )
    assert (
        np.mean(
            [
                results[row["doc_id"]]["kept"] == row["quality"]
                for row in table(tiny_folder, "labels")
            ]
        )
        > 0.93
    )


def test_page_texts(spark, tiny_folder):
    for page, row in zip(
        table(tiny_folder, "pages"),
        collect_sorted_by_id(queries.page_texts(spark, tiny_folder), "page_id"),
        strict=True,
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        expected = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            expected,
            len(expected),
        )


def test_near_duplicates(spark, tiny_folder, texts):
    fingerprints = [plain.fingerprint(text) for text in texts]
    components = plain.connected_components(
        list(range(len(texts))), plain.find_near_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert sorted(queries.near_copies(spark, tiny_folder).collect()) == expected


def test_conversation_prefixes(spark, tiny_folder):
    rows = [tuple(row.values()) for row in table(tiny_folder, "conversations")]
    expected = plain.trie_report(plain.group_conversations(rows))
    assert (
        sorted(queries.conversation_prefixes(spark, tiny_folder).collect()) == expected
    )


def test_periodic_runs(spark, tiny_folder, texts):
    actual = [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(queries.periodic_runs(spark, tiny_folder))
    ]
    assert actual == [
        plain.run_report(plain.split_on_whitespace(text)) for text in texts
    ]


def test_language_model_scores(spark, tiny_folder, texts):
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    reference_scores = plain.unigram_scores(
        texts,
        [
            text
            for text, is_held_out in zip(texts, held_out_mask, strict=True)
            if not is_held_out
        ],
    )
    n_training_tokens = sum(
        n_tokens
        for (n_tokens, _, _), is_held_out in zip(
            reference_scores, held_out_mask, strict=True
        )
        if not is_held_out
    )
    results = collect_sorted_by_id(queries.language_model_scores(spark, tiny_folder))
    assert [tuple(row.values())[1:6] for row in results] == [
        (is_held_out, n_tokens, n_known, n_training_tokens, pytest.approx(score))
        for is_held_out, (n_tokens, n_known, score) in zip(
            held_out_mask, reference_scores
        )
    ]
    assert np.median([row["bits_per_byte"] for row in results if row["held_out"]]) < 3


def test_cli_writes_query_result(spark, tiny_folder, texts, tmp_path):
    main(
        ["personal_data", "--input", tiny_folder, "--output", str(tmp_path / "found")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == len(texts)


def test_every_pipeline_stage_takes_effect(spark, tiny_folder, texts):
    training_labels = [
        row
        for row in table(tiny_folder, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 != 2
    ]
    toxic_text = max(
        (texts[row["doc_id"]] for row in training_labels if row["toxic"]), key=len
    )
    # The email address is synthetic.
    input_texts = [
        toxic_text,
        prose(1, 30),
        prose(1, 30),
        table(tiny_folder, "benchmark")[0]["text"],
        "mail jo@example.org",
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*input_texts, *EDGE_CASE_TEXTS[:4], "x"], [*range(9), 8]
        ),
        "score",
        "findings",
        "ids",
    )
    input_columns, ids_per_stage = docs_df.columns, []
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, tiny_folder))
        assert docs_df.columns == input_columns
        ids_per_stage.append([row["doc_id"] for row in collect_sorted_by_id(docs_df)])
    assert ids_per_stage == [
        [1, 2, 3, 4, 5, 6, 7, 8, 8],
        [1, 3, 4, 5, 8],
        [1, 4, 5, 8],
        [1, 4, 5, 8],
    ]
    assert [row["text"] for row in collect_sorted_by_id(docs_df)] == [
        prose(1, 30),
        "mail <EMAIL>",
        None,
        "x",
    ]
    assert [
        (row["doc_id"], row["sequence_id"])
        for row in collect_sorted_by_id(packing_stage(spark, docs_df, tiny_folder))
    ] == [(doc_id, 0) for doc_id in ids_per_stage[-1]]


def test_pipeline_does_not_truncate_long_text(spark, tiny_folder):
    body = "\n".join([prose(1, 30)] * 3000)
    # The email address is synthetic.
    docs_df = make_documents(spark, [f"{body} jo@example.org"])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, tiny_folder))
    expected = (
        Tokenizer.from_file(queries.load_word_tokenizer_config().path)
        .encode(f"{body} <EMAIL>", add_special_tokens=False)
        .ids
    )
    token_ids = np.frombuffer(
        b"".join(row["ids"] for row in collect_sorted_by_id(docs_df, "piece")), "<u4"
    )
    assert len(expected) > 100_000 and token_ids.tolist() == [*expected, 0]


def test_pipeline_handles_empty_tables(spark, tiny_folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{tiny_folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
