"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic documents, then near-duplicates, then documents with benchmark contamination. PII in the remaining
documents is redacted, and the texts are tokenized and packed. Each stage is materialized before the next one reads it.

`sf_dir` contains the Parquet tables `documents`, `labels` and `benchmark`. In every stage, empty input produces empty
output, null text is treated as an empty string, and long texts are not truncated. All stages except the last pass
extra columns through unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm import decontamination, packing, pii, queries, simhash, toxicity
from ebbwatch.llm.frames import materialize_and_clean_shuffle


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the `labels` table in `sf_dir`.

    A score equal to the threshold counts as toxic. Texts with no words are kept, and duplicate rows are either all
    kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_classifier(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of near-duplicates.

    Null IDs sort last, and ties on ID are broken by a hash of the text. Identical rows count as duplicates, as do
    all empty texts.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which 5% or more of the content overlaps the benchmark.

    Texts with no words are kept, and duplicate rows are either all kept or all dropped.
    """
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace addresses, card numbers and phone numbers with placeholder tags, keeping every row.

    Null text stays null, and duplicate rows are redacted identically.
    """
    return pii.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences of at most 2048 tokens.

    Returns each piece with its token IDs and its position in a sequence. An empty text produces only the end token.
    Every row is packed, and pieces of equal length are ordered by ID.
    """
    pieces = packing.pack_documents(docs, queries.load_word_tokenizer_config())
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
