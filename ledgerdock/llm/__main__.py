"""Run a ready-made corpus job over a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse

from ledgerdock.llm import jobs
from ledgerdock.session import build_session
from ledgerdock.storage import discard_intermediates

_JOBS = (
    "archived_pages boilerplate_lines contamination languages near_duplicates packed_pieces "
    "quality_scores repeated_passages similar_embeddings"
).split()


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerdock.llm", description=__doc__)
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output_dir", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session(args.job)
    try:
        getattr(jobs, args.job)(spark, args.data_dir).write.parquet(args.output_dir)
    finally:
        discard_intermediates(spark)


if __name__ == "__main__":
    main()
