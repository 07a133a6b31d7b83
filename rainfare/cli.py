"""Run any job from the command line: ``rainfare JOB --data-dir TABLES [--output-dir RESULTS]``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from rainfare.jobs import JOBS, Job, get_folder_params
from rainfare.session import build_session
from rainfare.sources.folders import OutputDirectory

_FOLDER_HELP = {
    "data_dir": "folder that holds the input tables as <table>.parquet",
    "input_dir": "folder of delivered CSV files",
    "coordinates_csv": "station positions as saved by station_geocode_export",
}


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rainfare", description="Run a job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for param, required in get_folder_params(job).items():
            if required:
                subparser.add_argument(
                    "--" + param.replace("_", "-"),
                    required=True,
                    help=_FOLDER_HELP[param],
                )
        subparser.add_argument(
            "--output-dir", help="folder in which to keep the job's tables"
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job and show the first rows of its result.

    If ``--output-dir`` is set and the job does not write its own tables, save the result under the job's name.
    """
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    job_kwargs = {param: args[param] for param in get_folder_params(job)}
    spark = build_session()
    result = job(spark, **job_kwargs)
    if args["output_dir"] and "output_dir" not in job_kwargs:
        result = OutputDirectory(spark, args["output_dir"], args["job"]).save(
            args["job"], result
        )
    result.show(truncate=False)
