"""Stage tables in the shared checkpoint folder and small column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlens.session import work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor repeats nothing that came before,
    and gives later joins the measured size of the table.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns whose names an operator is about to add.

    Names compare without case, as Spark resolves them.
    """
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def free_name(names: list[str], wish: str) -> str:
    """``wish``, or the first longer form of it that is not among ``names``."""
    taken = {n.lower() for n in names}
    while wish in taken:
        wish += "_"
    return wish


def add_fields(df: DataFrame, run: Callable, fields: dict[str, str], *inputs: Column) -> DataFrame:
    """``df`` with the fields that ``run`` returns for each row.

    ``run`` takes an Arrow array for each input and returns a struct array.  Only
    the inputs travel to Python.  Columns of ``df`` with a field's name are
    replaced.
    """
    kept = without(df, *fields).columns
    made = free_name(kept, "made")
    # Not deterministic in Spark's terms: a later filter then never runs it twice.
    udf = F.arrow_udf(run, ", ".join(f"{n} {t}" for n, t in fields.items())).asNondeterministic()
    out = df.select(*[df[f"`{c}`"] for c in kept], udf(*inputs).alias(made))
    return out.select(*[f"`{c}`" for c in kept], *[F.col(made)[n].alias(n) for n in fields])
