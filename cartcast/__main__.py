"""Command line: run one job over a data folder.

    python -m cartcast forecast --data /path/to/tables
    python -m cartcast training_set --data /path/to/tables --out /path/to/output --format parquet
    python -m cartcast --list

The data folder holds the monthly action exports and the profile table as
Parquet (`actions_2016_02.parquet`, `actions_2016_03.parquet`,
`actions_2016_04.parquet`, `users.parquet`).  Jobs that store tables write them
under `spark.checkpoint.dir`, which must name a folder the cluster shares.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartcast import queries


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartcast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--data", help="folder with the action exports and users.parquet")
    parser.add_argument("--out", help="write the result here instead of printing a sample")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(queries, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name:28s} {doc}")
        return 0
    if args.job not in job_names() or not args.data:
        parser.error("give a job from --list and --data")

    from cartcast.session import build_session

    spark = build_session(f"cartcast-{args.job}")
    result = getattr(queries, args.job)(spark, args.data)
    if args.out:
        result.write.mode("overwrite").option("header", True).format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
