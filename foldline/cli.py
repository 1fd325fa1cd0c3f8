"""Command-line interface: ``python -m foldline MODE --data DIR --out DIR [--set name=value ...]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from foldline.plans import (
    datasets,
    evaluation,
    grid,
    models,
    pictures,
    registry,
    run_log,
    selection,
    serving,
    streams,
    training,
)
from foldline.session import build_session

_PLAN_MODULES = (
    datasets,
    pictures,
    grid,
    training,
    run_log,
    selection,
    evaluation,
    models,
    registry,
    serving,
    streams,
)
_COMMAND_ALIASES = {
    "train": "train_select_register",
    "serve": "score_uploads",
    "promote": "promote_challengers",
}


def modes() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions keyed by name, plus short aliases for the main ones."""
    plans = {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__
        and "out_dir" in inspect.signature(plan).parameters
    }
    return {alias: plans[name] for alias, name in _COMMAND_ALIASES.items()} | plans


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    plan = modes()[args.mode]
    try:
        options = _load_options(plan, args.config, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    result_df = plan(
        spark or build_session(args.master), args.data, args.out, **options
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    modes_help = "\n".join(
        f"  {name:26}{inspect.getdoc(plan).splitlines()[0]}"
        for name, plan in modes().items()
    )
    parser = argparse.ArgumentParser(
        prog="foldline",
        epilog=f"modes:\n{modes_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("mode", choices=modes(), metavar="MODE")
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the input tables, or the tree to import",
    )
    parser.add_argument(
        "--out",
        help="folder that keeps results; jobs given the same one build on each other",
    )
    parser.add_argument(
        "--config", help="YAML or JSON file with training or serving settings"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the mode, as JSON or plain text; a dot reaches into it, as in config.top_k=3",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    return parser


def _load_options(
    plan: Callable, config_file: str | None, overrides: Sequence[str]
) -> dict:
    signature = inspect.signature(plan)
    options = {
        name: param.default
        for name, param in signature.parameters.items()
        if is_dataclass(param.default)
    }
    if config_file:
        if "config" not in options:
            raise ValueError("this mode takes no --config")
        options["config"] = options["config"].from_file(config_file)
    for override in overrides:
        path, _, raw_value = override.partition("=")
        name, *fields = path.split(".")
        value = (
            datetime.fromisoformat(raw_value)
            if name == "launched_at"
            else _parse_value(raw_value)
        )
        options[name] = _override_setting(options.get(name), fields, value)
    signature.bind(None, None, None, **options)
    return options


def _parse_value(raw_value: str) -> object:
    try:
        return json.loads(raw_value)
    except ValueError:
        return raw_value


def _override_setting(settings: object, fields: Sequence[str], value: object) -> object:
    if not fields:
        return value
    return replace(
        settings,
        **{
            fields[0]: _override_setting(
                getattr(settings, fields[0], None), fields[1:], value
            )
        },
    )
