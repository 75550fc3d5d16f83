"""Run a packaged job: ``python -m tenderflow <job> <tables_dir> [--out FOLDER] [--show N]``.

Without ``--out`` the job's result is shown; with it, the result is written
there as Parquet (the folder must not exist).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tenderflow.plans import jobs
from tenderflow.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if not name.startswith("_")
        and inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tenderflow", description=__doc__)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, conf={"spark.ui.showConsoleProgress": "false"})
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
