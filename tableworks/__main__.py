"""Runs one job over a data folder and writes its result.

    python -m tableworks list
    python -m tableworks <job> <data-folder> [--out PATH] [--format parquet|json|csv]
                         [--master local[*]]

``<job>`` is a job name such as ``best_paying_department`` or ``movies.genre_counts``
(module-qualified when a name is ambiguous). Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ["cars", "catalog_jobs", "devices", "employees", "exports", "movies", "orders", "stocks"]


def available_jobs() -> dict[str, object]:
    jobs: dict[str, object] = {}
    for module in MODULES:
        mod = importlib.import_module(f"tableworks.plans.{module}")
        for attr in dir(mod):
            if attr.endswith("_job") and callable(getattr(mod, attr)):
                name = attr[: -len("_job")]
                jobs[f"{module}.{name}"] = getattr(mod, attr)
                jobs.setdefault(name, getattr(mod, attr))
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tableworks")
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        print("\n".join(sorted(k for k in jobs if "." in k)))
        return 0
    if args.job not in jobs or args.folder is None:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    from tableworks.session import build_session

    spark = build_session(args.master, f"tableworks-{args.job}")
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
