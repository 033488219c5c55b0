"""Command-line interface for the corpus operators: run one on an input directory and write the result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ebbwatch.llm import queries, warc
from ebbwatch.session import start_session

_ARCHIVE_COMMAND = "archive_derivatives"
_QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_contamination,
        queries.conversation_prefixes,
        queries.language_model_scores,
        queries.near_copies,
        queries.packed_pieces,
        queries.page_texts,
        queries.periodic_runs,
        queries.personal_data,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.url_verdicts,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a single job, starting a Spark session if none is provided."""
    parser = argparse.ArgumentParser(prog="python -m ebbwatch.llm", description=__doc__)
    parser.add_argument("job", choices=[_ARCHIVE_COMMAND, *_QUERIES])
    parser.add_argument(
        "--input",
        required=True,
        help=f"folder of the tables, or of WARC files for {_ARCHIVE_COMMAND}",
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    spark = spark or start_session()
    if args.job == _ARCHIVE_COMMAND:
        warc.write_warc(
            warc.build_derivatives(warc.read_warc(spark, args.input)), args.output
        )
    else:
        _QUERIES[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
