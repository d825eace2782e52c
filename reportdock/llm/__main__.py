"""Command-line entry point: `python -m reportdock.llm QUERY --source FOLDER`."""

import argparse
from collections.abc import Sequence

from reportdock.llm import queries
from reportdock.session import build_session

_QUERIES = (
    queries.fertility_verdicts,
    queries.language_model_scores,
    queries.license_findings,
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.warc_round_trip,
    queries.simhash_groups,
    queries.quality_scores,
    queries.source_mix,
    queries.page_main_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one operator to a corpus, then save its result or show the first rows."""
    args = _build_parser().parse_args(argv)
    result = args.query(build_session(), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reportdock.llm")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="folder of the corpus's tables"
        )
        subparser.add_argument("--output", help="new folder for the result, as Parquet")
        subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    main()
