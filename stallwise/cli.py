"""Command-line interface: ``python -m stallwise <command> <source> [options]``.

Every public function that takes ``(spark, source, ...)`` is exposed as a command, with its keyword parameters as
options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from stallwise.session import build_session
from stallwise.sources.store import Store
from stallwise.streaming.runner import Feed

_PACKAGES = ("reports", "sources", "quality", "plans", "streaming", "models")
_OPTION_TYPES = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Decimal": {"type": Decimal},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
}


def _discover_commands() -> dict[str, Callable[..., DataFrame]]:
    commands = {}
    for package in (importlib.import_module(f"stallwise.{name}") for name in _PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                signature = inspect.signature(function)
                if (
                    list(signature.parameters)[:2] == ["spark", "source"]
                    and signature.return_annotation == "DataFrame"
                ):
                    commands[name] = function
    return {
        name: function
        for name, function in commands.items()
        if not name.startswith("_")
    }


COMMANDS = _discover_commands()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stallwise",
        description="Reports, checks and jobs for a multi-vendor shop.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "source", help="folder of a store, or of <table>.parquet files"
        )
        subparser.add_argument(
            "--requests", help="take the request log from this Parquet file or folder"
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command, source, requests, output = (
        options.pop(name) for name in ("command", "source", "requests", "output")
    )
    if "interval" in options:
        options["feed"] = Feed(
            options.pop("watch"),
            options.pop("files_per_batch"),
            options.pop("interval"),
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallwise").setLevel(logging.INFO)

    spark = build_session()
    store = Store.open(spark, source)
    result_df = COMMANDS[command](
        spark, store.reading("request_log", requests) if requests else store, **options
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation == "Feed":
        parser.add_argument("--watch", help="folder in which the stream's files arrive")
        parser.add_argument("--files-per-batch", type=int)
        parser.add_argument(
            "--interval", help='keep running, with a micro-batch every e.g. "1 minute"'
        )
        return
    kwargs = _OPTION_TYPES[parameter.annotation.removesuffix(" | None")]
    if parameter.default is parameter.empty:
        kwargs = kwargs | {"required": True}
    elif parameter.default is not None:
        kwargs = kwargs | {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
