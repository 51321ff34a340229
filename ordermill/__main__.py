"""Validate, clean, publish and analyse a web shop's exports."""

import argparse
import logging
import sys

from ordermill import GateError, build_session, catalog, run_etl
from ordermill.plans.feeds import load_raw_tables
from ordermill.streaming import jobs, runner

log = logging.getLogger("ordermill")


def main(argv: list[str] | None = None) -> int:
    """Run the CLI. Return 0 on success and 1 if the quality gate blocked publishing."""
    parser = _parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.action(options)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))
    except GateError as error:
        log.error(error)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--input", required=True, help="folder with the four CSV exports"
    )
    input_parser.add_argument(
        "--multiline", action="store_true", help="allow line breaks in fields"
    )

    etl = subparsers.add_parser("etl", parents=[input_parser], help="run the batch job")
    etl.add_argument(
        "--output", required=True, help="folder whose outputs are replaced"
    )
    etl.add_argument(
        "--gzip-quarantines", action="store_true", help="compress rows set aside"
    )
    etl.set_defaults(action=_etl)

    load = subparsers.add_parser(
        "load", parents=[input_parser], help="store exports as raw tables"
    )
    load.add_argument(
        "--tables", required=True, help="folder whose raw tables are replaced"
    )
    load.set_defaults(action=_load)

    query = subparsers.add_parser(
        "query", help="run one stage, audit, report, merge or model"
    )
    query.add_argument(
        "name", choices=catalog.QUERIES, metavar="NAME", help="as shown by 'list'"
    )
    query.add_argument(
        "--tables", required=True, help="folder with the raw Parquet tables"
    )
    query.add_argument(
        "--output", required=True, help="folder that receives results/NAME"
    )
    query.add_argument(
        "--set", action="append", nargs=2, default=[], metavar=("NAME", "VALUE")
    )
    query.set_defaults(action=_query)

    stream = subparsers.add_parser(
        "stream", help="process the files that land in a folder"
    )
    stream.add_argument(
        "name", choices=jobs.JOBS, metavar="NAME", help="as shown by 'list'"
    )
    stream.add_argument("--input", required=True, help="folder in which the files land")
    stream.add_argument(
        "--output", required=True, help="folder for outputs and checkpoints"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '1 minute'"
    )
    stream.set_defaults(action=_stream)

    subparsers.add_parser("list", help="show the queries and streams").set_defaults(
        action=_list
    )
    return parser


def _etl(options: argparse.Namespace) -> None:
    run_etl(
        build_session(),
        options.input,
        options.output,
        multiline=options.multiline,
        gzip_quarantines=options.gzip_quarantines,
    )


def _load(options: argparse.Namespace) -> None:
    load_raw_tables(build_session(), options.input, options.tables, options.multiline)


def _query(options: argparse.Namespace) -> None:
    try:
        parameters = catalog.parse_parameters(options.name, dict(options.set))
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    spark = build_session()
    path = catalog.run_query(
        spark, options.name, options.tables, options.output, **parameters
    )
    log.info("result written to %s", path)


def _stream(options: argparse.Namespace) -> None:
    spark = build_session()
    job = jobs.JOBS[options.name](jobs.Inbox(spark, options.input), options.output)
    if options.every:
        runner.run(spark, job, processingTime=options.every)
    else:
        runner.run_available_now(spark, job)


def _list(options: argparse.Namespace) -> None:
    for name, query in catalog.QUERIES.items():
        params_help = "".join(
            f" [{key} {value}]"
            for key, value in catalog.get_default_parameters(name).items()
        )
        print(f"query {name}: {catalog.get_description(query)}{params_help}")
    for name, job in jobs.JOBS.items():
        print(f"stream {name}: {catalog.get_description(job)}")


if __name__ == "__main__":
    sys.exit(main())
