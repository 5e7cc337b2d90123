"""Command-line interface for running any report or job by name."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tallyhouse import registry, streaming
from tallyhouse.ordering import ACTION_LISTS, report_sort_order
from tallyhouse.runtime import scratch_space
from tallyhouse.session import build_session
from tallyhouse.sources.star import FILE_FORMATS, Source, Star

# Sources other than plain files: the output directory of a full load, or a catalog database.
_SOURCE_FACTORIES = {"stored": Star.stored, "catalog": Star.in_catalog}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named report or job, and show or export its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)

    spark = build_session()
    options = {
        option.name: getattr(args, option.name)
        for option in registry.options(args.function)
    }
    with scratch_space(spark):
        result = args.function(spark, _resolve_source(spark, args), **options)
        name = args.function.__name__
        file_format = args.export_format
        sorted_result = result.orderBy(report_sort_order(name, result.columns))
        if args.export:
            export_df = sorted_result if name in ACTION_LISTS else result
            export_df.write.format(file_format).options(
                **FILE_FORMATS[file_format]
            ).save(args.export)
        else:
            sorted_result.show(args.show, truncate=False)


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source_format == "parquet" and not args.feeds:
        return args.source
    if factory := _SOURCE_FACTORIES.get(args.source_format):
        star = factory(spark, args.source)
    else:
        star = Star.open(spark, args.source, args.source_format)
    return star.with_feeds(args.feeds) if args.feeds else star


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Sales analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in registry.entry_points().items():
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(function=function, source_format="parquet", feeds=None)
        command.add_argument("source", help="the folder or database of input tables")
        if not function.__module__.startswith(streaming.__name__):
            command.add_argument(
                "--source-format", choices=[*FILE_FORMATS, *_SOURCE_FACTORIES]
            )
            command.add_argument(
                "--feeds",
                metavar="FOLDER",
                help="take the change messages from this folder",
            )
        command.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--export",
            metavar="FOLDER",
            help="write the whole result to this new folder instead",
        )
        command.add_argument(
            "--export-format", choices=list(FILE_FORMATS), default="parquet"
        )
        for option in registry.options(function):
            _add_option(command, option)
    return parser


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    """Add a CLI flag for a keyword parameter, parsing values as its annotated type."""
    flag = f"--{option.name.replace('_', '-')}"
    option_type, *_ = typing.get_args(option.annotation) or [option.annotation]
    if option_type is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=option.default
        )
    else:
        command.add_argument(
            flag,
            type=date.fromisoformat if option_type is date else option_type,
            nargs="+" if isinstance(option.default, tuple) else None,
            default=option.default,
            help="default: %(default)s",
        )
