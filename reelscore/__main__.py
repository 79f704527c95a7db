"""Run one named job from the command line.

    python -m reelscore JOB FOLDER [--out PATH] [--show N] [--param NAME=VALUE ...]

FOLDER holds the raw tables. With ``--out`` the result is written there as
Parquet (replacing earlier output); otherwise the first ``--show`` rows are
printed. Parameters are passed to the job as numbers when they parse as
numbers, else as text.
"""

from __future__ import annotations

import argparse
import sys

from reelscore.plans.catalog import JOBS
from reelscore.session import build_session


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelscore", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.folder, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
