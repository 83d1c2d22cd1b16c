"""Run a named corpus query and write its result: ``python -m trialmill.llm QUERY DATA_DIR RESULT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from trialmill.llm import queries
from trialmill.session import build_session

QUERIES = (
    queries.main_texts,
    queries.warc_records,
    queries.license_labels,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.lattice_scores,
    queries.near_duplicate_classes,
    queries.benchmark_leaks,
    queries.importance_sample,
    queries.infilling_examples,
    queries.token_counts,
    queries.token_id_files,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the query."""
    parser = ArgumentParser(
        "python -m trialmill.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "data_dir",
            help="folder with a <table>.parquet for each table that the query reads",
        )
        subparser.add_argument("result", help="new folder for the result, as Parquet")
        if query in (queries.warc_records, queries.token_id_files):
            subparser.add_argument(
                "--target", help="new folder for the files (default: scratch space)"
            )
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    output_path = options.pop("result")
    query(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
