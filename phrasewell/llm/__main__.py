"""Run a training-data job on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from phrasewell.llm import queries
from phrasewell.session import create_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(prog="phrasewell.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for job in queries.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument("output_dir")
    arguments = parser.parse_args(argv)

    folder = f"{arguments.output_dir}/{arguments.name}"
    extra_args = [folder] if arguments.job is queries.token_files else []
    result_df = arguments.job(create_session(), arguments.data_dir, *extra_args)
    result_df.write.parquet(f"{folder}/result")
    print(f"Wrote {folder}/result")


if __name__ == "__main__":
    main()
