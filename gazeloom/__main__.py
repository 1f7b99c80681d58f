"""Run one job from the command line: ``python -m gazeloom <job> <data_dir>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from gazeloom import jobs
from gazeloom.session import build_session


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="gazeloom", description="Looking-time data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--save", help="a new folder for the returned rows, as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if param.default is None else type(param.default)
            flag = f"--{param.name.replace('_', '-')}"
            help_text = f"default: {param.default}"
            kwargs = (
                {"action": argparse.BooleanOptionalAction}
                if arg_type is bool
                else {"type": arg_type}
            )
            subparser.add_argument(
                flag, default=param.default, help=help_text, **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
