"""CLI for the predefined jobs: `python -m trackmart.llm <job> <data> <output>`."""

import argparse
from collections.abc import Sequence

from trackmart.llm import jobs
from trackmart.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.page_texts,
        jobs.document_languages,
        jobs.deduplicated_lines,
        jobs.near_duplicates,
        jobs.source_mix,
        jobs.formatted_chats,
        jobs.bpe_round_trip,
        jobs.packed_tokens,
        jobs.nearest_embeddings,
        jobs.top_scoring_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="trackmart.llm")
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.replace("%", "%%"))
        subparser.add_argument("data", help="folder of input tables")
        subparser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
