"""Let bindings for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it.

    Intended for large, rarely taken branches. Spark skips codegen for the wrapped expression,
    which keeps the generated code for the common branch small enough for the JVM to compile.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
