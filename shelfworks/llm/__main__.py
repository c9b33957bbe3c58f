"""Run one corpus query: ``python -m shelfworks.llm NAME --source FOLDER``."""

import argparse

from shelfworks.llm import queries
from shelfworks.session import build_session

_QUERIES = (
    queries.language_id,
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.quality_rules,
    queries.quality_classifier,
    queries.toxicity,
    queries.personal_data,
    queries.html_extraction,
    queries.bpe_round_trip,
    queries.packing,
)


def main(argv: list[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet, or print its first rows."""
    parser = argparse.ArgumentParser("shelfworks.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--source", required=True, help="folder with the input tables"
        )
        subparser.add_argument("--output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(build_session(f"shelfworks {args.query.__name__}"), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
