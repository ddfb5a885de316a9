"""Run a job by name: ``python -m skein <job> <data_dir> [--param NAME=VALUE ...] [--out PATH] [--show N]``.

``data_dir`` holds the input tables as ``<name>.parquet``. ``--param`` sets a
keyword argument of the job (integers are converted), for example
``--param trace_id=4bf92f...`` or ``--param k=20``. The result is written as
Parquet to ``--out``, or its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from skein.plans import relay, sensor, spans, topic_log
from skein.session import build_session


def jobs() -> dict:
    """Every ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in (sensor, relay, topic_log, spans):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the job and show or write its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m skein", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument for the job; may repeat")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    args = parser.parse_args(argv)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    spark = build_session(args.master, cluster=args.cluster)
    result = available[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
