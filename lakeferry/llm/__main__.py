"""``python -m lakeferry.llm JOB --data-dir FOLDER --output FOLDER``: run a built-in corpus job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lakeferry.definitions import get_module_jobs
from lakeferry.llm import jobs
from lakeferry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    available_jobs = get_module_jobs(jobs)
    parser = argparse.ArgumentParser(
        prog="python -m lakeferry.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}\n    {job.__doc__}" for name, job in available_jobs.items()
        ),
    )
    parser.add_argument(
        "job", choices=available_jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="holds documents.parquet and the job's other tables",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    available_jobs[args.job](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
