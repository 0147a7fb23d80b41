"""Run a ready-made job from the command line and write its result as parquet.

    python -m pulsewatch list
    python -m pulsewatch run status_history --input /data/logs --output /data/out/status_history

``--input`` is a folder holding beat_log.parquet, status_log.parquet and
start_marks.parquet (each may be a folder of parquet files).
"""

import argparse
import sys

from pulsewatch.plans import archive, feed, history, traffic

MODULES = (archive, feed, history, traffic)


def jobs() -> dict:
    """Every public ``(spark, base_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[: code.co_argcount] == ("spark", "base_dir"):
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="pulsewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--input", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(f"{name:32s} {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m pulsewatch list'", file=sys.stderr)
        return 2
    from pulsewatch.session import build_session

    spark = build_session(args.master)
    available[args.job](spark, args.input).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
