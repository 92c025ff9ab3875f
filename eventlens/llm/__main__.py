"""Run one corpus operator: ``python -m eventlens.llm <report> DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eventlens.llm import queries
from eventlens.session import build_session

REPORTS = (
    queries.divergence_quality,
    queries.redirect_url_filter,
    queries.string_kernel_language,
    queries.whole_token_counts,
    queries.markov_secret_scan,
    queries.template_contamination,
    queries.simhash_groups,
    queries.pareto_source_mix,
    queries.repeated_passage_removal,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write it as Parquet."""
    parser = argparse.ArgumentParser(
        "eventlens.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="report", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"eventlens {args.report.__name__}"
    )
    args.report(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
