"""Feature selection and training configuration for the lapse model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.functions.draws import split_random
from holdfast.models.preparation import Preparation
from holdfast.models.training import BoostSettings, TrainingSet
from holdfast.plans.lapse.features import ROW_FEATURES, history_features
from holdfast.plans.lapse.terms import PANEL_KEY
from holdfast.sources.schemas import (
    HOUSEHOLD_ASSETS,
    POLICY_AGES,
    POLICY_AMOUNTS,
    POLICY_CATEGORIES,
)

SEED = 101
SPLIT_WEIGHTS = {"train": 75, "valid": 12.5, "test": 12.5}

# MLlib takes plain gradient steps, which are small for a rare event. A learning rate up to 0.5 never overshoots.
BOOST_SETTINGS = BoostSettings(
    learning_rate=0.5, trees=100, max_depth=5, patience=10, seed=SEED
)

# The model uses only the columns listed here and in `numeric_features`. This excludes record IDs, the valuation
# period, the previous model's score, and anything derived from the target events.
_PARTY_CATEGORIES = [
    "gndr_cd",
    "mrtl_stat_cd",
    "subj_state_cd",
    "prim_occup_cd",
    "net_wrth_cd",
]
_PARTY_NUMERIC_COLUMNS = [
    "deceased_ind",
    "rtl_dstrb_orphn_cd",
    "subj_aum_amt",
    "incm_rng_cd",
    "num_policies_hh",
]
_REQUEST_NUMERIC_COLUMNS = ["closed", "num_sr_catg", "max_sr_time"]
CATEGORICAL_FEATURES = [*POLICY_CATEGORIES, *_PARTY_CATEGORIES, "current_status"]


def numeric_features() -> list[str]:
    """Return the numeric policy, person, household, request and history columns of the feature table."""
    base_columns = [
        *POLICY_AGES,
        *POLICY_AMOUNTS,
        *_PARTY_NUMERIC_COLUMNS,
        *HOUSEHOLD_ASSETS,
        *_REQUEST_NUMERIC_COLUMNS,
    ]
    return [*base_columns, *ROW_FEATURES, *history_features()]


def with_split(features: DataFrame) -> DataFrame:
    """Add a `split` column (`train`, `valid` or `test`), assigned deterministically from the row's key."""
    return features.withColumn("split", split_random(PANEL_KEY, SPLIT_WEIGHTS, SEED))


def build_training_set(
    df: DataFrame,
    key: Sequence[str],
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
    max_training_rows: int | None = None,
) -> TrainingSet:
    """Build a training set from rows with a `split` column, fitting scaling and encoding on `train` only."""
    train_df = df.where(col("split") == "train")
    return TrainingSet.of(
        df,
        key,
        Preparation.unit_scaled(train_df, numeric_columns, categorical_columns),
        max_training_rows,
    )


def training_set_from_features(
    features: DataFrame,
    extra_numeric_columns: Sequence[str] = (),
    max_training_rows: int | None = None,
) -> TrainingSet:
    """Split the feature table and build a training set from it."""
    numeric_columns = [*numeric_features(), *extra_numeric_columns]
    return build_training_set(
        with_split(features),
        PANEL_KEY,
        numeric_columns,
        CATEGORICAL_FEATURES,
        max_training_rows,
    )
