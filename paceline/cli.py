"""Run a job from the command line: `python -m paceline JOB DATA_DIR [--out DIR]`."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from paceline import plans, streaming
from paceline.session import build_session
from paceline.sources.store import Warehouse

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def jobs() -> Jobs:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            registry |= discover_jobs(importlib.import_module(module_info.name))
    return registry


def main(argv: Sequence[str] | None = None, known: Jobs | None = None) -> None:
    """Run a job and show its first rows, saving the result if an output directory is given."""
    known = known or jobs()
    help_lines = (
        f"  {name:27}{job.__doc__.splitlines()[0]}" for name, job in known.items()
    )
    parser = argparse.ArgumentParser(
        prog="paceline",
        epilog="jobs:\n" + "\n".join(help_lines).replace("%", " percent"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=known, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder of input tables or device files")
    parser.add_argument("--out", help="where to keep the job's tables and its result")
    parser.add_argument("--show", type=int, default=20, help="how many rows to print")
    args = parser.parse_args(argv)

    job = known[args.job]
    out_param = inspect.signature(job).parameters.get("out_dir")
    if out_param and out_param.default is out_param.empty and not args.out:
        parser.error(f"{args.job} works on stored tables and needs --out")

    spark = build_session()
    result_df = job(
        spark, args.data_dir, **({"out_dir": args.out} if out_param else {})
    )
    if args.out:
        result_df = (
            Warehouse(spark, args.out).within("results").replace(args.job, result_df)
        )
    result_df.show(args.show, truncate=False)
