"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

| Table | Columns |
|---|---|
| `documents` | `doc_id`, `text`, `lang` |
| `labels` | `doc_id`, `toxic` |
| `benchmark` | `item_id`, `text` |
| `pages` | `page_id`, `url`, `html` |
| `conversations` | `conv_id`, `turn`, `role`, `text` |
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from ebbwatch.llm import (
    decontamination,
    language_model,
    main_text,
    packing,
    periodic,
    pii,
    prefix_trie,
    quality,
    repeats,
    simhash,
    toxicity,
    unigrams,
    url_filter,
)
from ebbwatch.llm.batches import sanitize_text
from ebbwatch.llm.url_filter import UrlRule
from ebbwatch.llm.words import WORD_PATTERN
from ebbwatch.sources.scratch import materialize

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
# Domain name keywords that indicate advertising, adult, gambling, pharmacy and spam sites.
BLOCKED_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from `folder`. Also set an Arrow batch size suited to long texts, unless already configured."""
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "6m")
    )
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_classifier(spark: SparkSession, folder: str) -> toxicity.Classifier:
    """Train a toxicity classifier on the labeled documents, excluding the held-out set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.train_classifier(read_table(spark, folder, "documents"), labels)


def load_word_tokenizer_config(
    tokenizer_folder: str | None = None,
) -> packing.TokenizerConfig:
    """Return the config for the 49k word-level tokenizer in `tokenizer_folder`, which defaults to TOKENIZER_DIR."""
    path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return packing.TokenizerConfig(path, end_id=0, ignores_spacing=True)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a count and digest of the matching items."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    n_items = size("items").cast("bigint")
    digest = sha2(array_join("items", ","), 256)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_classifier(spark, folder)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules, falling back to the keyword-based domain blocklist."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    verdicts = url_filter.filter_urls(
        pages, url_filter.build_keyword_blocklist(pages, BLOCKED_KEYWORDS), URL_RULES
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "listed_key")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's duplicated passages of 50 or more words, and its text with later occurrences removed."""
    return repeats.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "repeated_spans",
        "removed_spans",
        "text",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts and a digest of each document's plain PII, and the `spans` of both plain and obfuscated PII."""

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    def count_findings(findings: Column, kind: str) -> Column:
        return (
            size(F.filter(findings, lambda x: x["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    findings = col("personal_data")
    plain_findings = F.filter(findings, lambda x: ~x["disguised"])
    return pii.find_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings(plain_findings, kind) for kind in pii.PII_TYPES),
        sha2(format_spans(plain_findings), 256).alias("base_sha256"),
        format_spans(findings).alias("spans"),
        (size(findings) - size(plain_findings)).cast("bigint").alias("n_disguised"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.tokenize_and_split(
        documents, load_word_tokenizer_config(tokenizer_folder)
    ).withColumn("ids_crc32", crc32("ids"))
    return packing.assign_sequences(
        pieces.drop("ids"), packing.estimate_shard_count(documents)
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference distribution, and `kept` flag."""
    return quality.assess_quality(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_shared_lines",
        "n_marked_lines",
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the minimum id among its near-duplicates."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct conversation prefix with its member count and the tokens saved by deduplicating its subtree."""
    return build_prefix_report(
        prefix_trie.build_conversation_paths(read_table(spark, folder, "conversations"))
    )


def build_prefix_report(paths: DataFrame) -> DataFrame:
    """Return the prefix trie nodes for `paths`, each with a digest of the conversation ids that end there."""
    paths = materialize(paths)
    nodes = prefix_trie.build_prefix_trie(paths)
    terminal_nodes = nodes.filter("n_ends > 0").join(
        prefix_trie.compute_terminal_digests(paths), "path_id"
    )
    non_terminal_nodes = nodes.filter("n_ends = 0").withColumn(
        "ends_sha256", sha2(lit(""), 256)
    )
    columns = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256 n_ends"
    return terminal_nodes.unionByName(non_terminal_nodes).select(*columns.split())


def periodic_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's periodic run count, its most repetitive run, and digests of its runs and collapsed text."""
    return build_periodic_run_report(read_table(spark, folder, "documents"))


def build_periodic_run_report(documents: DataFrame) -> DataFrame:
    """Build the `periodic_runs` report for `documents`. The run with the most periods is shown; ties go to the first."""
    best_run_expr = """reduce(runs, get(runs, 0),
        (best, run) -> if(run.length * best.period > best.length * run.period, run, best)) AS best"""
    run_lines_expr = "transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\\n'))"
    normalized_text = array_join(
        regexp_extract_all(sanitize_text("text"), lit(WORD_PATTERN), 0), " "
    ).alias("kept")
    collapsed = periodic.collapse_runs(documents.select("doc_id", "text")).select(
        "*", expr(best_run_expr), normalized_text
    )
    return collapsed.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.start",
        "best.length",
        "best.period",
        "1000 * best.length DIV best.period AS exponent_milli",
        f"sha2(array_join({run_lines_expr}, ''), 256) AS runs_sha256",
        "sha2(kept, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped_words",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on a 90% split.

    Documents with a null id are scored, but are neither used for training nor marked as held out.
    """
    documents = read_table(spark, folder, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    train_df = documents.filter(~held_out)
    model = language_model.train_language_model(train_df)
    vocabulary = unigrams.count_tokens(train_df)
    scored, cost = language_model.compute_text_scores(documents, model)
    passthrough_columns = ["doc_id", held_out.alias("held_out"), cost.alias("cost")]
    return unigrams.score_unigrams(scored, vocabulary, passthrough_columns).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{vocabulary.tokens}L AS train_tokens",
        "base_score",
        "cost.score",
        "cost.bits_per_byte",
    )
