"""Run one job from the command line.

    python -m shelfrank JOB DATA_DIR [--show N] [--out PATH] [--master URL]

``DATA_DIR`` holds the tables as ``<table>.parquet``.  The result is printed
(``--show``) or written as Parquet (``--out``).  Stored models and stage
outputs go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from shelfrank.config import build_session
from shelfrank.plans import exports, model, profiles, ranking, recommend, runs, stored
from shelfrank.streaming import export_ingest, model_refresh, recommendations

MODULES = (recommend, model, profiles, ranking, exports, runs, stored, export_ingest, model_refresh, recommendations)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit("unknown job: " + name)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
