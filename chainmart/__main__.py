"""Run one job from the command line.

    python -m chainmart <job> <data_dir> [--set NAME=VALUE ...] [--out PATH] [--show N]

``--set`` gives the job's own options, such as ``target`` (the folder its tables last in),
``run_date`` or ``whale_usd``. Writes the job's result as Parquet to ``--out`` (replacing it), or prints ``--show``
rows. ``python -m chainmart --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chainmart import jobs, session


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def job_options(job, settings: list[str]) -> dict[str, object]:
    """The options in ``settings`` (NAME=VALUE), as numbers where the job takes numbers."""
    known = inspect.signature(job).parameters
    others = next((p for p in known.values() if p.kind is p.VAR_KEYWORD), None)
    options = {}
    for name, given, value in (s.partition("=") for s in settings):
        parameter = known.get(name, others)
        if not given or parameter is None:
            raise SystemExit(f"{job.__name__} has no option {name!r}, or it lacks a value")
        options[name] = float(value) if parameter.annotation == "float" else value
    return options


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m chainmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an option of the job")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--input-gb", type=float, help="approximate input size, to size shuffles")
    args = parser.parse_args()
    registry = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    options = job_options(registry[args.job], args.set)
    if args.input_gb:
        spark = session.builder(int(args.input_gb * (1 << 30)), f"chainmart-{args.job}").getOrCreate()
    else:
        spark = SparkSession.builder.appName(f"chainmart-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
