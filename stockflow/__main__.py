"""Run one report job from the command line.

    python -m stockflow JOB BASE_DIR [--param NAME=VALUE ...] [--out PATH] [--format parquet|csv|json] [--show N]

JOB is a function of ``stockflow.plans.jobs`` (``--list`` prints them all). The
result is written to ``--out`` in the given format, or its first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession


def job_names() -> list[str]:
    from stockflow.plans import jobs

    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    )


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return None if text.lower() in ("none", "null") else text


def parse_params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param expects NAME=VALUE, got {pair!r}")
        out[name] = _value(value)
    return out


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stockflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        from stockflow.plans import jobs

        for name in names:
            summary = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:36s} {summary}")
        return 0
    if args.job not in names or not args.base_dir:
        parser.error(f"give a job ({', '.join(names[:5])}, ...; see --list) and a base folder")
    from stockflow.plans import jobs
    from stockflow.session import build_session

    spark = spark or build_session()
    df = getattr(jobs, args.job)(spark, args.base_dir, **parse_params(args.param))
    if args.out:
        writer = df.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
