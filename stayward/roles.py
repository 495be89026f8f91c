"""Column role definitions (label, features, identifiers, key) and required-column validation."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ColumnRoles:
    """The label, feature and identifier columns of a table.

    ``key`` lists the columns that uniquely identify a row. Random splits and tie-breaks are derived from it,
    so they do not depend on partitioning or row order. Identifiers and keys cannot be features.
    """

    label: str
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        leaked_cols = sorted(
            {self.label, *self.identifiers, *self.key} & set(self.features)
        )
        if leaked_cols:
            raise ValueError(
                f"The label, identifiers and keys cannot be features: {leaked_cols}"
            )

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def required_key(self) -> tuple[str, ...]:
        if not self.key:
            raise ValueError(
                "Random draws derive from the row's key, so the column roles must name one."
            )
        return self.key

    def to_record(self) -> dict[str, Any]:
        return {
            "target": self.label,
            "drop_cols": list(self.identifiers),
            "categorical_cols": list(self.categorical),
            "numeric_cols": list(self.numeric),
            "key_cols": list(self.key),
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Self:
        return cls(
            label=record["target"],
            numeric=tuple(record["numeric_cols"]),
            categorical=tuple(record["categorical_cols"]),
            identifiers=tuple(record["drop_cols"]),
            key=tuple(record.get("key_cols", ())),
        )


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if a required column is missing. Names are case-sensitive."""
    missing_cols = sorted(set(required_cols).difference(df.columns))
    if missing_cols:
        raise ValueError(
            f"The table lacks columns. Missing: {missing_cols}. Found: {sorted(df.columns)}."
        )
    return df


# Column roles for the bank's customer table.
BANK = ColumnRoles(
    label="exited",
    numeric=(
        "credit_score",
        "age",
        "tenure",
        "balance",
        "num_of_products",
        "has_cr_card",
        "is_active_member",
        "estimated_salary",
    ),
    categorical=("geography", "gender"),
    identifiers=("row_num", "customer_id", "surname"),
    key=("row_num",),
)

# Maps each customer table column to its CSV header, in export order.
BANK_CSV_HEADERS = {
    "row_num": "RowNumber",
    "customer_id": "CustomerId",
    "surname": "Surname",
    "credit_score": "CreditScore",
    "geography": "Geography",
    "gender": "Gender",
    "age": "Age",
    "tenure": "Tenure",
    "balance": "Balance",
    "num_of_products": "NumOfProducts",
    "has_cr_card": "HasCrCard",
    "is_active_member": "IsActiveMember",
    "estimated_salary": "EstimatedSalary",
    "exited": "Exited",
}
