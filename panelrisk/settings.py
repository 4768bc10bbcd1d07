"""Pipeline settings, loaded from a TOML file such as ``params.toml``."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from panelrisk import clinical
from panelrisk.functions.draws import DEFAULT_SEED

TEST_FRACTION = 0.2
ROLLING_WINDOW = 6
FOLDS = 5
NEGATIVES_PER_POSITIVE = 2
TOP_FEATURES = 20
ATTRIBUTION_ROWS = 2000
TREE_BINS = 32

# Variables missing in more than this percentage of training rows get a missingness indicator,
# because whether they were measured at all is informative.
MISSING_INDICATOR_PCT = 70

# Alert threshold search grid: (start, inclusive stop, step).
THRESHOLDS = (0.05, 0.95, 0.01)

ALL_MODELS = (
    "baseline",
    "logistic",
    "forest",
    "boosted",
    "boosted_deep",
    "boosted_deep_ablated",
)


@dataclass(frozen=True)
class InputSettings:
    """Patient data sources: either a ``{hospital: folder}`` mapping or a directory of tables."""

    folders: Mapping[str, str] = field(default_factory=dict)
    tables: str | None = None
    required_hospitals: Sequence[str] = clinical.HOSPITALS


@dataclass(frozen=True)
class PreprocessSettings:
    """Patient-level test fraction, rolling window size and missingness indicator threshold."""

    test_share: float = TEST_FRACTION
    window: int = ROLLING_WINDOW
    indicator_pct: float = MISSING_INDICATOR_PCT


@dataclass(frozen=True)
class TrainSettings:
    """Model training and hyperparameter search settings.

    ``forest_scale`` and ``boosting_scale`` multiply the tree counts in the search grids. The search
    ranks candidates by ``search_metric``. It regularises boosted trees by tuning the minimum rows
    per leaf (``boosting_leaf_rows``) and the minimum split gain (``boosting_min_gains``).
    Trees discretise each feature into ``tree_bins`` bins. Completed fits are cached in the
    ``fit_store`` directory, which jobs can share, or under each job's own output if it is unset.
    """

    models: Sequence[str] = ALL_MODELS
    candidates: int = 10
    folds: int = FOLDS
    others_per_septic: int = NEGATIVES_PER_POSITIVE
    forest_scale: float = 1.0
    boosting_scale: float = 1.0
    search_metric: str = "auprc"
    boosting_leaf_rows: Sequence[int] = (5, 20, 100)
    boosting_min_gains: Sequence[float] = (0.0, 0.001, 0.01)
    tree_bins: int = TREE_BINS
    ablation_reuses_settings: bool = False
    threshold_metric: str = "f1"
    thresholds: Sequence[float] = THRESHOLDS
    parallel_fits: int = 8
    fit_store: str | None = None


@dataclass(frozen=True)
class EvaluateSettings:
    """Model selection and explainability settings."""

    metric: str = "auprc"
    level: str = "row"
    importance: bool = True
    attribution: bool = True
    attribution_rows: int = ATTRIBUTION_ROWS
    top_features: int = TOP_FEATURES


@dataclass(frozen=True)
class Settings:
    """Settings for a pipeline run. Each stage writes to its own directory under ``output``.

    ``columns`` maps the standard key and label column names to their names in the input tables.
    """

    output: str
    input: InputSettings
    seed: int = DEFAULT_SEED
    log_level: str = "INFO"
    columns: Mapping[str, str] = field(default_factory=dict)
    preprocess: PreprocessSettings = PreprocessSettings()
    train: TrainSettings = TrainSettings()
    evaluate: EvaluateSettings = EvaluateSettings()


SECTIONS = {
    "input": InputSettings,
    "preprocess": PreprocessSettings,
    "train": TrainSettings,
    "evaluate": EvaluateSettings,
}


def load_settings(path: str) -> Settings:
    """Load settings from TOML, using defaults for missing parameters and rejecting unknown ones."""
    with open(path, "rb") as file:
        config = tomllib.load(file)

    def parse_section(section: str) -> dict:
        entries = config.get(section, {}).items()
        return {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in entries
        }

    try:
        sections = {name: cls(**parse_section(name)) for name, cls in SECTIONS.items()}
        return Settings(**config | sections)
    except TypeError as error:
        raise ValueError(f"Invalid parameter file {path}: {error}") from error
