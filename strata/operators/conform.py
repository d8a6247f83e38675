"""Fit a DataFrame to a declared schema by column name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.values import nan_to_null


class SchemaMismatch(ValueError):
    """Raised when a frame carries columns the target does not declare."""


def conform(df: DataFrame, schema: T.StructType, drop_extra: bool = False,
            drop: Iterable[str] = ()) -> DataFrame:
    """Columns of `schema`, in its order, matched by name.

    Missing columns become NULL, present ones are cast strictly (a value that
    does not fit fails the job), NaN in a double column becomes NULL. Columns
    the schema lacks raise unless they are listed in `drop` or `drop_extra`.
    """
    wanted = {f.name for f in schema.fields}
    extra = [c for c in df.columns if c not in wanted and c not in set(drop)]
    if extra and not drop_extra:
        raise SchemaMismatch(f"columns not in the target schema: {extra}")
    present = set(df.columns)
    columns = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                value = value.cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        if isinstance(field.dataType, T.DoubleType):
            value = nan_to_null(value)
        columns.append(value.alias(field.name))
    return df.select(*columns)
