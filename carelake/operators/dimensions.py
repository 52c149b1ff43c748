"""Attaching dimension attributes to (pre-aggregated) facts.

The join strategy is Spark's choice: it broadcasts a dimension whose size is
known to be small and otherwise shuffles, where adaptive execution can still
change the strategy or split skewed partitions.  Joins are left outer: facts
without a match keep NULL attributes, and a dimension key held by several rows
repeats the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_dimension(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join `dim` (key column plus attributes) to `facts` on `key`."""
    return facts.join(dim, on=key, how="left")
