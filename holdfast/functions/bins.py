"""Binning of numeric values into labelled intervals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from holdfast.functions.arithmetic import ColumnLike, as_column


@dataclass(frozen=True)
class Bins:
    """Labelled right-closed intervals, `(lower, upper]`.

    `include_lowest` also closes the first interval on the left. Nulls and out-of-range values get the `outside` label.
    """

    edges: Sequence[float]
    labels: Sequence[str]
    include_lowest: bool = False
    outside: str | None = None

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1 or list(self.edges) != sorted(
            set(self.edges)
        ):
            raise ValueError("Bins need rising edges, one more than there are labels")

    def label(self, value: ColumnLike) -> Column:
        """Return the label of the bin that contains the value."""
        value = as_column(value)
        outside_label = lit(self.outside).cast("string")
        lowest_edge, *upper_edges = self.edges
        result = when(
            value < lowest_edge if self.include_lowest else value <= lowest_edge,
            outside_label,
        )
        for edge, label in zip(upper_edges, self.labels):
            result = result.when(value <= edge, label)
        return result.otherwise(outside_label)
