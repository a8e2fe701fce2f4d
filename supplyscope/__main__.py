"""Run one report or job: ``python -m supplyscope NAME DATA_DIR [--rows N]``."""

from __future__ import annotations

import argparse

from supplyscope.queries import QUERIES
from supplyscope.session import local_session


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("name", choices=sorted(QUERIES))
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args()
    spark = local_session(cores=args.cores)
    QUERIES[args.name](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
