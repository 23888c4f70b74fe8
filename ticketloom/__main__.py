"""The command line: `python -m ticketloom JOB DATA_DIR [--output-dir DIR] [--use NAME=VALUE]`."""

import argparse
import ast
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from ticketloom import plans
from ticketloom.session import build_session


def find_jobs() -> dict[str, Callable]:
    """Return the jobs that the `ticketloom.plans` modules export in `__all__`, keyed by name."""
    modules = [
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def _parse_arg_value(raw_value: str) -> object:
    """Parse a Python literal such as 0.6 or '/data', falling back to resolving a MODULE:OBJECT reference."""
    try:
        return ast.literal_eval(raw_value)
    except (SyntaxError, ValueError):
        return pkgutil.resolve_name(raw_value)


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run one job, then write its result to Parquet or show the first rows."""
    jobs = jobs or find_jobs()
    parser = argparse.ArgumentParser(
        prog="ticketloom",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name:31} {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("--output-dir", help="where the job delivers its files")
    parser.add_argument(
        "--result", help="a new folder for the job's result, as Parquet"
    )
    parser.add_argument(
        "--use",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="pass the job a literal or a MODULE:OBJECT",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    options = {
        name: _parse_arg_value(raw_value)
        for name, _, raw_value in (item.partition("=") for item in args.use)
    }
    if args.output_dir:
        options["output_dir"] = args.output_dir
    try:
        inspect.signature(job).bind_partial(**options)
    except TypeError as exc:
        parser.error(f"{args.job} {exc}")

    result_df = job(build_session(), args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
