"""Build names for datasets, experiments, models and runs, and parse settings from those names."""

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, is_dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldline.functions.numeric import to_exact_fraction

_MIN_FIXED_NOTATION_RATE = 0.0001
# Enough decimal places to round-trip any double at or above _MIN_FIXED_NOTATION_RATE.
_MAX_DECIMALS = 21


def format_dataset_name(
    prefix: str, fraction: float, split_shares: Mapping[str, float]
) -> str:
    """Build a dataset name such as ``dishes_10%_tr70_va15_te15``."""
    splits = [
        f"{split[:2]}{int(to_exact_fraction(share) * 100)}"
        for split, share in split_shares.items()
    ]
    return "_".join([prefix, f"{float(to_exact_fraction(fraction) * 100):g}%", *splits])


def experiment_name(dataset: str, launched_at: datetime) -> str:
    return f"{dataset}_{launched_at:%Y-%m-%d_%H-%M-%S}"


def format_learning_rate(rate: Column) -> Column:
    """Format the rate as the shortest string that round-trips: ``0.0001``, ``1.0``, ``2.5e-05``.

    A plain cast would give ``1.0E-4``, which matches no run name.
    """
    notation = F.when(rate < _MIN_FIXED_NOTATION_RATE, "e").otherwise("f")
    precisions = F.sequence((notation == "f").cast("int"), F.lit(_MAX_DECIMALS))
    candidates = F.transform(
        precisions, lambda n: F.printf(F.format_string("%%.%d%s", n, notation), rate)
    )
    return F.get(F.filter(candidates, lambda text: text.cast("double") == rate), 0)


def model_name(architecture: Column, hidden_units: Column, lr_text: Column) -> Column:
    return F.concat(architecture, F.lit("_hu"), hidden_units, F.lit("_lr"), lr_text)


def format_config(hidden_units: Column, lr_text: Column) -> Column:
    return F.concat(F.lit("hu="), hidden_units, F.lit(",lr="), lr_text)


def parse_hidden_units(config: Column) -> Column:
    return _extract_setting(config, "hu", r"[+-]?\d+").try_cast("int")


def parse_learning_rate(config: Column) -> Column:
    return _extract_setting(
        config, "lr", r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
    ).try_cast("double")


def _extract_setting(config: Column, name: str, number_pattern: str) -> Column:
    return F.regexp_extract(
        F.regexp_extract(config, f"{name}=([^,]*)", 1),
        rf"^\s*({number_pattern})\s*\z",
        1,
    )


def deterministic_id(*parts: Column | str) -> Column:
    """Hash ``parts`` to 32 hex digits, so rerunning a job produces the same run or request id."""
    return F.md5(F.concat_ws("/", *parts))


def hash_settings(*settings: object) -> int:
    """Hash a job's settings to a positive 56-bit integer, so a job only resumes with identical settings."""
    serializable = [
        asdict(setting) if is_dataclass(setting) else setting for setting in settings
    ]
    payload = json.dumps(serializable, sort_keys=True, default=str)
    return int.from_bytes(hashlib.sha256(payload.encode()).digest()[:7])


def format_seconds(seconds: Column) -> Column:
    """Format an exact duration, rounded half up, e.g. ``1234.50 sec``."""
    return F.concat(seconds.cast("decimal(24, 2)").cast("string"), F.lit(" sec"))
