"""Run one corpus operator over a data folder, with the settings used in production."""

import argparse
from collections.abc import Sequence
from inspect import getdoc

from reelmart.llm import queries
from reelmart.runtime import get_or_create_session

QUERIES = (
    queries.perplexity_quality,
    queries.licence_scan,
    queries.toxicity_scores,
    queries.url_verdicts,
    queries.exact_copies,
    queries.simhash_near_dedup,
    queries.repeated_passages,
    queries.benchmark_decontamination,
    queries.best_fit_packing,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line, and write or show its result."""
    parser = argparse.ArgumentParser(prog="reelmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=getdoc(query), description=getdoc(query)
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument(
            "--out", help="new folder for the result as Parquet; default: show it"
        )
        subparser.set_defaults(query=query)

    args = parser.parse_args(argv)
    result_df = args.query(
        get_or_create_session(f"reelmart {args.query.__name__}"), args.data
    )
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(truncate=False)
