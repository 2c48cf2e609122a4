"""Build structs with named fields."""

from pyspark.sql import Column
from pyspark.sql.functions import struct


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument, in the order given."""
    return struct(*(value.alias(name) for name, value in fields.items()))
