"""Arrow UDF helpers for the few sequential rules that run in Python on groups of bounded size."""

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


def make_array_udf(
    func: Callable[..., object], return_ddl: str
) -> Callable[..., Column]:
    """Wrap a Python function that takes lists as an Arrow UDF over array columns."""
    register_pickle_by_value()
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply, return_type)
