"""Run one job from the command line.

    python -m lakeshop list
    python -m lakeshop top_sellers /data/shop --show 20
    python -m lakeshop fact_sales /data/shop --write /lake/star/fact_sales --format parquet
    python -m lakeshop live /data/shop --root /lake/live --every "10 seconds" --refresh 600

A job is any public function of (spark, data folder) in ``lakeshop.plans``;
when a name exists both as a batch job and as a stream, the stream wins.
Writing replaces the output folder's contents.  ``live`` keeps the warehouse
under ``--root`` current until it is interrupted or terminated, and goes on from
there when started again.
"""

from __future__ import annotations

import argparse
import inspect
import signal
import threading

from .plans import batch, changes, history, live, phased, streams, warehouse
from .session import build_session

_MODULES = [live, phased, streams, batch, warehouse, history, changes]


def jobs() -> dict:
    """Job name -> function of (spark, folder)."""
    found = {}
    for module in reversed(_MODULES):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def run_live(spark, folder: str, root: str | None, every: str, refresh: float) -> None:
    """Keep a live warehouse running until the process is asked to end."""
    stopped = threading.Event()
    for sign in (signal.SIGINT, signal.SIGTERM):
        signal.signal(sign, lambda *_: stopped.set())
    live.LiveWarehouse(spark, folder, root).run(stopped, every, refresh)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeshop")
    parser.add_argument("job", help="a job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the tables")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--write", help="write the result to this folder")
    parser.add_argument("--format", default="parquet", help="output format for --write")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the launcher's")
    parser.add_argument("--root", help="live: the folder of the warehouse; default: a new one under the working folder")
    parser.add_argument("--every", default="10 seconds", help="live: how often new messages are taken up")
    parser.add_argument("--refresh", type=float, default=600, help="live: seconds between refreshes of the star schema")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return
    if args.job == "live" and args.folder:
        run_live(build_session(master=args.master), args.folder, args.root, args.every, args.refresh)
        return
    if args.job not in registry or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(master=args.master)
    df = registry[args.job](spark, args.folder)
    if args.write:
        df.write.mode("overwrite").format(args.format).save(args.write)
    if args.show or not args.write:
        df.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
