"""Let-bindings for reusing a subexpression within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), lambda bound: func(bound))[0]
