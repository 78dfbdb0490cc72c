"""Command-line interface: ``python -m stallwise.llm <job> <corpus folder> <output folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from stallwise.llm import queries
from stallwise.session import build_session

JOBS = (
    queries.scan_secrets,
    queries.screen_quality,
    queries.pack_sequences,
    queries.score_cross_entropy,
    queries.encode_and_decode,
    queries.group_by_simhash,
    queries.scan_personal_data,
    queries.find_neighbours,
    queries.remove_repeated_lines,
    queries.score_toxicity,
    queries.group_by_minhash,
    queries.share_prefixes,
    queries.align_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="stallwise.llm", description="Prepare a text corpus for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "source",
            help="folder of documents.parquet and the other tables of a corpus",
        )
        subparser.add_argument("output", help="new Parquet folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
