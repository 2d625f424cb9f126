"""Run one report job from the command line and write its result as Parquet.

    spark-submit --py-files supplygrid.zip -m supplygrid sccf_report_job <tables folder> <output> \
        [--as-of 2024-06-30] [--store <report store>] [--facts-dir <curated facts>] \
        [--work <state of a streaming job>]

The output folder must not exist yet.  A streaming job goes on where the last run with the same ``--work``
folder stopped.
``python -m supplygrid --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from supplygrid.plans import frames, history, ingest, jobs, senders, supply, trends
from supplygrid.streaming import incremental, refresh

MODULES = (ingest, frames, trends, jobs, history, senders, supply, incremental, refresh)


def job_functions() -> dict:
    """Public functions of (spark, tables_dir, optional parameters) returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if ([p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_defaulted
                    and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supplygrid", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--as-of")
    parser.add_argument("--store")
    parser.add_argument("--facts-dir")
    parser.add_argument("--work")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = job_functions()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    for key, value in (("as_of", args.as_of), ("store", args.store), ("facts_dir", args.facts_dir), ("work", args.work)):
        if value is not None:
            if key not in params:
                parser.error(f"{args.job} takes no --{key.replace('_', '-')}")
            kwargs[key] = value
    spark = SparkSession.builder.appName(f"supplygrid {args.job}").getOrCreate()
    fn(spark, args.tables_dir, **kwargs).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
