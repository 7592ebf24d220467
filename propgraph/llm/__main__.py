"""Run a corpus job on a folder of Parquet tables and write its result to OUTPUT/result."""

import argparse
from collections.abc import Sequence

from propgraph import files
from propgraph.llm.jobs import JOBS, archive_round_trip
from propgraph.session import build_session
from propgraph.sinks.tables import write_table
from propgraph.workspace import release_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="propgraph.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "input",
        help="folder with documents.parquet, benchmark.parquet and pages.parquet",
    )
    parser.add_argument("output", help="folder to write below")
    args = parser.parse_args(argv)

    spark, job = build_session(), JOBS[args.job]
    options = (
        {"destination": files.join(args.output, "archives")}
        if job is archive_round_trip
        else {}
    )
    try:
        write_table(job(spark, args.input, **options), args.output, "result").show()
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
