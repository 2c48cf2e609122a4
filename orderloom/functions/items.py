"""Expressions over an order's item list, which has one element per unit and may hold nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    lit,
)


def item_count(items: str = "order_items") -> Column:
    """The length of the list, null elements included; 0 for a null list."""
    # Counting the ids keeps the other fields of the items out of the scan.
    return coalesce(array_size(f"{items}.id"), lit(0))


def item_ids(items: str = "order_items") -> Column:
    """The non-null item ids in list order, repeats included; empty for a null list."""
    return coalesce(array_compact(f"{items}.id"), array())


def sum_prices(items: str = "order_items") -> Column:
    """The prices added up in list order, which matters in floating point; 0 without prices."""
    zero = lit(0.0)
    total = aggregate(
        f"{items}.price", zero, lambda sum_, price: sum_ + coalesce(price, zero)
    )
    return coalesce(total, zero)
