"""Scalar functions defined once in SQL and shared by stored views and DataFrames."""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql import functions as F


class SqlFunction:
    """Decorator that makes a SQL-building function return a Column.

    Operands are column names or SQL expressions. Call ``.sql`` to get the SQL string instead,
    for use in a view or another ``SqlFunction``.
    """

    def __init__(self, build_sql: Callable[..., str]) -> None:
        self.sql = build_sql
        update_wrapper(self, build_sql)

    def __call__(self, *args: object) -> Column:
        return F.expr(self.sql(*args))


@SqlFunction
def unfused(value: str) -> str:
    """Wrap a value in an identity lambda to exclude its projection from whole-stage codegen.

    Whole-stage code generation puts a projection into one method. With a dozen validated casts,
    that method exceeds the JIT compiler's size limit and runs about six times slower. Spark skips
    whole-stage codegen for any projection with a lambda. Wrap a cheap or rarely evaluated branch.
    """
    return f"get(transform(array({value}), same -> same), 0)"
