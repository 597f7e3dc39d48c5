"""Configuration for the collections jobs. A JSON config file only needs to specify overrides of the defaults."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, is_dataclass, replace
from datetime import date
from typing import Any, Self

from holdfast.models.training import BoostSettings
from holdfast.plans.experiments.analysis import AnalysisSettings

# Column mappings from the two servicing systems to the standard schema, and the standard column types.
_SYSTEM_A_RENAMES = {
    "acc_id": "account_id",
    "loan_num": "loan_number",
    "amt_due": "amount_due",
    "last_pay": "last_payment_date",
}
_SYSTEM_B_RENAMES = {
    "account": "account_id",
    "loan": "loan_number",
    "balance": "amount_due",
    "payment_date": "last_payment_date",
}
_STANDARD_TYPES = {
    "account_id": "str",
    "loan_number": "str",
    "amount_due": "float",
    "last_payment_date": "datetime",
    "credit_score": "float",
    "annual_income": "float",
    "line_no": "int",
    "collection_success": "bool",
}


@dataclass(frozen=True)
class Source:
    """A loan data source and its mapping to the standard column names.

    Depending on `type`, `path` is the name of a job input table (`table`), a file or directory (`parquet`,
    `csv`), or a JDBC URL (`sql`). CSV columns are read as strings unless `schema` declares their types. `query`,
    `partition_column` and `options` apply to JDBC sources.
    """

    name: str
    path: str
    type: str = "table"
    renames: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None
    encoding: str = "UTF-8"
    query: str = "SELECT * FROM collections_data"
    partition_column: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


SYSTEM_A = Source("system_a", "loans_a", renames=_SYSTEM_A_RENAMES)
SYSTEM_B = Source("system_b", "loans_b", renames=_SYSTEM_B_RENAMES)


@dataclass(frozen=True)
class ConsolidationSettings:
    """Settings for merging sources. Deduplication on `key` prefers the first listed source, then the lowest `order`."""

    sources: Sequence[Source] = (SYSTEM_A, SYSTEM_B)
    types: Mapping[str, str] = field(default_factory=_STANDARD_TYPES.copy)
    key: Sequence[str] = ("account_id", "loan_number")
    order: str = "line_no"
    output_format: str = "parquet"


@dataclass(frozen=True)
class FeatureSettings:
    """Input columns for feature engineering. Columns missing from the loan data are skipped."""

    as_of: date = date(2024, 1, 1)
    date_columns: Sequence[str] = ("last_payment_date", "loan_origination_date")
    categorical_columns: Sequence[str] = (
        "state",
        "loan_type",
        "property_type",
        "employment_status",
    )
    numerical_columns: Sequence[str] = (
        "loan_amount",
        "annual_income",
        "credit_score",
        "debt_to_income",
    )
    interaction_pairs: Sequence[Sequence[str]] = (
        ("loan_amount", "annual_income"),
        ("credit_score", "debt_to_income"),
        ("days_delinquent", "payment_frequency"),
    )
    max_features: int = 100


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for fitting the model with the `boosting` hyperparameters on at most `max_training_rows` labelled loans.

    If `tune` is set, a hyperparameter search of `trials` trials runs first. Each trial fits up to `max_trees` trees,
    stopping early after `trial_patience` trees with no improvement in validation loss. The best configuration is then
    trained with early stopping after `patience` trees with no improvement in ROC AUC.
    """

    seed: int = 42
    test_size: float = 0.2
    boosting: BoostSettings = BoostSettings()
    max_training_rows: int | None = None
    tune: bool = False
    trials: int = 100
    max_trees: int = 1000
    trial_patience: int = 15
    patience: int = 50
    cross_validate: bool = False
    folds: int = 5


@dataclass(frozen=True)
class ExperimentSettings:
    """Settings for assigning loans to experiment arms, calculating sample size and analysing results."""

    experiment_id: str = "EXP_NEW"
    assignment_date: date = date(2024, 1, 1)
    strata: Sequence[str] = ("credit_tier", "state")
    seed: int = 42
    expected_effect: float = 0.2
    power: float = 0.8
    analysis: AnalysisSettings = AnalysisSettings(
        covariates=("credit_score", "loan_amount", "annual_income", "borrower_age")
    )


@dataclass(frozen=True)
class CollectionsConfig:
    """Top-level configuration. `outcome` is the boolean label column that the model predicts."""

    outcome: str = "collection_success"
    consolidation: ConsolidationSettings = ConsolidationSettings()
    features: FeatureSettings = FeatureSettings()
    training: TrainingSettings = TrainingSettings()
    experiment: ExperimentSettings = ExperimentSettings()

    @property
    def key(self) -> list[str]:
        """The columns that uniquely identify a consolidated loan."""
        return list(self.consolidation.key)

    @classmethod
    def from_dict(cls, overrides: Mapping[str, Any]) -> Self:
        """Override the defaults with parsed JSON of the same structure. Unknown settings raise `ValueError`."""
        return _apply_overrides(cls(), overrides)


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    changes = {}
    for name, value in overrides.items():
        if name not in vars(defaults):
            raise ValueError(
                f"Unknown setting {name!r}; {type(defaults).__name__} has {list(vars(defaults))}"
            )
        default = getattr(defaults, name)
        if is_dataclass(default):
            value = _apply_overrides(default, value)
        elif isinstance(default, date):
            value = date.fromisoformat(value)
        elif name == "sources":
            value = [Source(**source) for source in value]
        changes[name] = value
    return replace(defaults, **changes)


DEFAULT_CONFIG = CollectionsConfig()
