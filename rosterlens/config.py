"""Job configuration: settings, defaults and YAML/JSON loading."""

import json
import logging
import os
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from rosterlens.functions.bands import TENURE_BANDS, parse_tenure_edges
from rosterlens.runtime.filesystem import require_location
from rosterlens.vocabulary import DEPARTMENTS, GENDERS, LEVELS, REPORT_DATE

try:
    import yaml
except ImportError:
    yaml = None

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskWeights:
    """Weight of each factor in the full risk score."""

    promotion_gap: float = 0.25
    manager_change: float = 0.15
    salary_below_avg: float = 0.15
    satisfaction_below_avg: float = 0.15
    low_rating: float = 0.15
    declining_trend: float = 0.10
    rating_volatility: float = 0.05

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError("Risk score weights must not be negative")


@dataclass(frozen=True)
class FeatureSettings:
    """Risk score thresholds and weights, and toggles for the classifier's rating features."""

    recent_rating: bool = True
    rating_trend: bool = True
    avg_rating: bool = True
    promotion_gap_threshold: float = 24.0
    manager_change_threshold: float = 2.0
    risk_score_weights: RiskWeights = RiskWeights()

    def switched_off(self) -> set[str]:
        """Return the names of the disabled classifier features."""
        return {
            field.name for field in fields(self) if getattr(self, field.name) is False
        }


@dataclass(frozen=True)
class ModelSettings:
    """Evaluation settings for the attrition classifier."""

    test_size: float = 0.2
    cv_folds: int = 5
    random_state: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.test_size < 1:
            raise ValueError(
                f"test_size must lie between 0 and 1, not {self.test_size}"
            )
        if self.cv_folds < 2:
            raise ValueError(f"cv_folds must be at least 2, not {self.cv_folds}")


@dataclass(frozen=True)
class DataSettings:
    """Input path, and whether CSV fields may be multiline."""

    input_path: str = ""
    line_breaks: bool = True


@dataclass(frozen=True)
class OutputSettings:
    """Report directory, whether to save the enriched rows, and streaming snapshot retention."""

    output_dir: str = "outputs"
    save_csv: bool = True
    snapshots_kept: int = 3


@dataclass(frozen=True)
class Config:
    """Top-level settings, mirroring the structure of the config file."""

    report_date: date = REPORT_DATE
    departments: tuple[str, ...] = DEPARTMENTS
    levels: tuple[str, ...] = LEVELS
    genders: tuple[str, ...] = GENDERS
    tenure_bands: tuple[str, ...] = TENURE_BANDS
    data: DataSettings = DataSettings()
    feature_engineering: FeatureSettings = FeatureSettings()
    model: ModelSettings = ModelSettings()
    output: OutputSettings = OutputSettings()

    def __post_init__(self) -> None:
        parse_tenure_edges(self.tenure_bands)

    def override(self, **overrides: Any) -> "Config":
        """Return a copy with overrides such as ``model={"cv_folds": 3}``, ignoring None values."""
        return _apply_overrides(self, overrides, "config")


def load_config(spark: SparkSession, source: Config | str | None = None) -> Config:
    """Load the file at ``source`` over the defaults. A ``Config`` instance is returned as is."""
    if source is None or isinstance(source, Config):
        return source or Config()
    text = require_location(spark, source, "Config file").read_text()
    if str(source).endswith(".json"):
        return _apply_overrides(Config(), json.loads(text), "config")
    if yaml is None:
        raise ValueError(
            f"Reading {source} needs PyYAML; install it or use a .json file"
        )
    try:
        return _apply_overrides(Config(), yaml.safe_load(text), "config")
    except yaml.YAMLError as exc:
        raise ValueError(f"{source} is not valid YAML: {exc}") from exc


def load_job_config(
    spark: SparkSession,
    source: Config | str | None,
    input_path: str | None,
    output_dir: str | None,
) -> Config:
    """Load the config for a job that reads an export. Path arguments override configured paths."""
    config = load_config(spark, source).override(
        data={"input_path": input_path}, output={"output_dir": output_dir}
    )
    if not config.data.input_path:
        raise ValueError(
            "No input: pass a path, or set data.input_path in the configuration"
        )
    return config


def _apply_overrides(current: Any, override: Any, name: str) -> Any:
    """Recursively merge ``override`` into ``current``, coercing values to each setting's type."""
    if override is None:
        return current
    if is_dataclass(current) and isinstance(override, Mapping):
        known_keys = {field.name for field in fields(current)}
        for unknown_key in override.keys() - known_keys:
            log.warning("Ignoring the unknown setting %s.%s", name, unknown_key)
        changes = {
            key: _apply_overrides(getattr(current, key), override[key], f"{name}.{key}")
            for key in override.keys() & known_keys
        }
        return replace(current, **changes)
    if isinstance(override, os.PathLike):
        override = os.fspath(override)
    if isinstance(current, date) and isinstance(override, str):
        return date.fromisoformat(override)
    if (type(current), type(override)) in ((float, int), (tuple, list)):
        return type(current)(override)
    if type(override) is not type(current):
        raise ValueError(
            f"{name} must be of type {type(current).__name__}, not {override!r}"
        )
    return override
