"""Binary indicator features for student traits, shared across models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Maps each trait to its source column and the labels encoded as 1. Labels must match the stored values exactly.
TRAITS = {
    "female": ("gender", ["female"]),
    "reduced_lunch": ("lunch", ["free/reduced"]),
    "prepared": ("test_prep", ["completed"]),
    "parent_degree": ("parent_education", ["bachelor", "master", "doctorate"]),
}


def build_indicators(*names: str) -> dict[str, Column]:
    """Build 0/1 columns for the named traits (all by default). Unlisted and null labels map to 0."""
    selected_traits = {name: TRAITS[name] for name in names or TRAITS}
    return {
        name: when(col(column).isin(labels), 1).otherwise(0)
        for name, (column, labels) in selected_traits.items()
    }
