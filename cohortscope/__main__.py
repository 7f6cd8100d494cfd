"""Run one job from the command line.

    python -m cohortscope JOB FOLDER [--clusters FILE] [--output PATH] [--show N] [--param NAME=VALUE ...]

FOLDER holds expression_matrix.parquet, matrix_header.parquet and
gene_clusters.parquet.  With --clusters, FOLDER is the original comma-separated
expression file and FILE the catalogue; streaming jobs need the folder.  The result is written as Parquet to --output, or its
first rows are printed.  --param passes keyword arguments to the job (numbers
are read as numbers; comma-separated values become lists, so a one-item list is
written with a trailing comma, e.g. --param cluster_ids=42,).
"""

from __future__ import annotations

import argparse

from cohortscope.plans import catalogue, exports, incremental, matrix_checks, models, ranking, resampling
from cohortscope.streaming import matrix_stream

MODULES = (ranking, matrix_checks, catalogue, exports, incremental, resampling, models, matrix_stream)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def parse_value(text: str):
    if "," in text:
        return [parse_value(part) for part in text.split(",") if part != ""]
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cohortscope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--clusters")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)

    from cohortscope.session import configured_session

    spark = configured_session()
    params = dict(p.split("=", 1) for p in args.param)
    source = (args.folder, args.clusters) if args.clusters else args.folder
    result = find_job(args.job)(spark, source, **{k: parse_value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
