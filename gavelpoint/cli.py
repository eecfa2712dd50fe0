"""Run any report or job from the command line; its keyword arguments become options."""

import argparse
import inspect
import logging
import sys
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from gavelpoint.operators.auctions.rules import STORED_THRESHOLD, Stored, Threshold
from gavelpoint.plans import (
    auction_jobs,
    auction_reports,
    estimates,
    market_jobs,
    market_reports,
    predictions,
    quality,
    site_selection,
)
from gavelpoint.session import get_session
from gavelpoint.streaming import auctions, boards, traffic

Command = Callable[..., DataFrame]

MODULES = (
    auction_jobs,
    auction_reports,
    quality,
    market_reports,
    market_jobs,
    site_selection,
    estimates,
    predictions,
    auctions,
    boards,
    traffic,
)
OPTION_HELP = {
    "output": "the folder to publish into; a job goes on from what it finds there",
    "requests": "a log of calls other than the table auction_request",
    "source": "the folder into which files arrive; without it, the stored table is fed in",
    "checkpoint": "the stream's checkpoint folder; without it, one inside the output",
    "end_of_input": "no more will arrive, so release all that is waiting",
    "batches": "into how many consecutive batches a stored table is cut; default: %(default)s",
    "max_files": "the most files of the source to take into one batch",
    "products": "the ids of the products to answer for; without it, all",
    "threshold": "INCREMENT,MULTIPLIER or 'none'; without it, the stored one, or else 0.05,1.0",
}


def commands() -> dict[str, Command]:
    """Return all report and job functions, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, registry: Mapping[str, Command] | None = None
) -> int:
    """Run a command from ``registry`` and show the first rows or save the full result."""
    registry = registry or commands()
    options = vars(_build_parser(registry).parse_args(argv))
    command = registry[options.pop("command")]
    num_rows, save_path, save_format = (
        options.pop(name) for name in ("rows", "save", "format")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gavelpoint").setLevel(logging.INFO)
    try:
        result_df = command(get_session(), **options)
    except (ValueError, AnalysisException) as error:
        print(f"gavelpoint: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.format(save_format).option("header", True).save(save_path)
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def _build_parser(registry: Mapping[str, Command]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gavelpoint", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in registry.items():
        description = inspect.getdoc(command).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "folder", help="the input tables, or the output folder of a job"
        )
        for parameter in list(inspect.signature(command).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            help_text = OPTION_HELP.get(parameter.name, "default: %(default)s")
            kwargs = {
                "default": parameter.default,
                "help": help_text,
            } | _argument_options(parameter)
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
    return parser


def _argument_options(parameter: inspect.Parameter) -> dict[str, object]:
    kind = _union_members(parameter.annotation)[0]
    if kind is bool:
        return {"action": "store_true"}
    if kind is Threshold:
        return {"type": _threshold}
    if typing.get_origin(kind) is Sequence:
        return {"type": _get_type_converter(*typing.get_args(kind)), "nargs": "+"}
    return {"type": _get_type_converter(kind)}


def _get_type_converter(kind: type) -> Callable[[str], object]:
    converters = {
        Decimal: _decimal,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
    }
    return converters.get(kind, kind)


def _union_members(annotation: object) -> tuple:
    return (
        typing.get_args(annotation)
        if isinstance(annotation, types.UnionType)
        else (annotation,)
    )


def _threshold(text: str) -> Threshold | Stored | None:
    if text in ("stored", "none"):
        return STORED_THRESHOLD if text == "stored" else None
    increment, multiplier = text.split(",")
    return Threshold(_decimal(increment), _decimal(multiplier))


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None
