"""Preprocessing that converts table columns into a model's feature vector."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from holdfast.operators.encoding import LabelEncoding
from holdfast.operators.quantiles import exact_medians
from holdfast.operators.scaling import Scaler
from holdfast.session import run_concurrently
from holdfast.sources.storage import read_json_document, write_json_document

UNSEEN_CODE = -1


@dataclass(frozen=True)
class Preparation:
    """Null imputation, scaling and label encoding, fitted once on the training rows."""

    fills: Mapping[str, float]
    scaler: Scaler | None = None
    codes: LabelEncoding | None = None

    @classmethod
    def zero_filled(cls, numeric_cols: Sequence[str]) -> Self:
        """Create a preprocessor that fills nulls with 0 and needs no fitting."""
        return cls(dict.fromkeys(numeric_cols, 0.0))

    @classmethod
    def median_filled(cls, train_df: DataFrame, numeric_cols: Sequence[str]) -> Self:
        """Fit a preprocessor that imputes nulls with the training median, or 0 if the column is entirely null."""
        return cls(
            {
                name: median or 0.0
                for name, median in exact_medians(train_df, numeric_cols).items()
            }
        )

    @classmethod
    def unit_scaled(
        cls,
        train_df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> Self:
        """Fit a preprocessor that zero-fills and min-max scales numeric columns, and label-encodes categorical ones."""
        scaler, encoding = run_concurrently(
            train_df.sparkSession,
            [
                lambda: Scaler.min_max(
                    train_df.fillna(0, list(numeric_cols)), numeric_cols, constant=0.0
                ),
                lambda: (
                    LabelEncoding.fit(train_df, categorical_cols)
                    if categorical_cols
                    else None
                ),
            ],
        )
        return cls(dict.fromkeys(numeric_cols, 0.0), scaler, encoding)

    @property
    def names(self) -> list[str]:
        """The source column names, in feature vector order."""
        return [*self.fills, *(self.codes.columns if self.codes else ())]

    def inputs(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Replace each feature column with its preprocessed numeric value."""
        feature_exprs = {
            name: expr(formula) for name, formula in self._formulas().items()
        }
        return self._coded(df, key).withColumns(feature_exprs).select(df.columns)

    def vectors(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a `features` vector column, leaving the other columns unchanged."""
        return self.arrays(df, key).withColumn(
            "features", array_to_vector(col("features"))
        )

    def arrays(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add a `features` array column, leaving the other columns unchanged."""
        features = expr(f"array({', '.join(self._formulas().values())})")
        encoded_cols = [f"{name}_code" for name in self.names[len(self.fills) :]]
        return self._coded(df, key).withColumn("features", features).drop(*encoded_cols)

    def _coded(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        return self.codes.transform(df, key, unseen=UNSEEN_CODE) if self.codes else df

    def _formulas(self) -> dict[str, str]:
        formulas = {
            name: f"coalesce(double(`{name}`), {fill!r}D)"
            for name, fill in self.fills.items()
        }
        if self.scaler:
            formulas = {
                name: self.scaler.formula(name, imputed)
                for name, imputed in formulas.items()
            }
        if self.codes:
            formulas |= {name: f"double(`{name}_code`)" for name in self.codes.columns}
        return formulas

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to a directory."""
        state = {
            "fills": self.fills,
            "scaler": self.scaler and asdict(self.scaler),
            "coded": bool(self.codes),
        }
        write_json_document(spark, f"{path}/numbers.json", state)
        if self.codes:
            self.codes.save(f"{path}/categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor written by `save`."""
        state = read_json_document(spark, f"{path}/numbers.json")
        encoding = (
            LabelEncoding.load(spark, f"{path}/categories") if state["coded"] else None
        )
        return cls(
            state["fills"], state["scaler"] and Scaler(**state["scaler"]), encoding
        )
