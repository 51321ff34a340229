"""Run one corpus job on a directory of tables and write its result as Parquet."""

import argparse

from ordermill import build_session
from ordermill.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.importance_resampling,
        queries.quality_rules,
        queries.license_scan,
        queries.fuzzy_line_dedup,
        queries.substring_dedup,
        queries.minhash_near_dedup,
        queries.embedding_near_dedup,
        queries.curriculum_mix,
        queries.best_fit_packing,
        queries.arrow_token_files,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill.llm", description=__doc__)
    parser.add_argument("name", choices=JOBS)
    parser.add_argument(
        "--tables", required=True, help="folder with the Parquet tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder that receives results/NAME"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.name]
    output_kwargs = (
        {"output_dir": args.output} if job is queries.arrow_token_files else {}
    )
    df = job(build_session(), args.tables, **output_kwargs)
    df.write.parquet(f"{args.output}/results/{args.name}", mode="overwrite")


if __name__ == "__main__":
    main()
