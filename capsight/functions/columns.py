"""Small column-expression helpers shared by the operators."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading/trailing white space: space, tab, CR, LF, form feed, vertical tab.
_EDGE_WS = r"^[ \t\r\n\f\x0B]+|[ \t\r\n\f\x0B]+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of every kind, not only spaces."""
    return F.regexp_replace(col, _EDGE_WS, "")


def replace_exact(col: Column, mapping: dict) -> Column:
    """Replace whole values by a lookup; other values (and nulls) stay."""
    expr = None
    for old, new in mapping.items():
        expr = (F.when(col == old, F.lit(new)) if expr is None
                else expr.when(col == old, F.lit(new)))
    return col if expr is None else expr.otherwise(col)


def round_half_even(col: Column, digits: int) -> Column:
    """Scale, round half to even, scale back; the rounding of array libraries."""
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip a value to [lo, hi]; null stays null."""
    return F.when(col.isNull(), F.lit(None)).otherwise(
        F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row.

    The one-row side is broadcast: its size is fixed at one row, so the join
    never shuffles the large side.
    """
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one").drop("_one")


def zero_if_null(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in cols})


# Largest row count of a table that a join broadcasts to every task. A
# larger table is joined by a shuffle join instead (with adaptive skew
# handling), so what is broadcast never grows with the data past this.
BROADCAST_MAX_ROWS = 200_000


def bounded_side(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The small side of a join: checkpointed, counted, and marked for
    broadcast only when it holds at most ``max_rows`` rows.

    Used for per-group tables joined back to their members (group keys such
    as outlet type have few values, so a shuffle join on them would send a
    whole large group to one task) and for label dictionaries. When the
    count is over the limit the table comes back unmarked, and the join
    shuffles both sides on the key. Nothing stays in storage under the plan of
    ``small``, so a later read of changed sources never meets old rows.
    """
    return sized_side(cut_lineage(small), max_rows)


def sized_side(held: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """:func:`bounded_side` for a table that is checkpointed already."""
    return F.broadcast(held) if held.count() <= max_rows else held


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared checkpoint folder, its plan run once.

    A checkpoint of an unpersisted plan runs it twice (once to count, once
    to write the files), so the rows are held in executor storage while the
    files are written and released afterwards. Later steps read the files,
    which survive the loss of any executor.
    """
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint()
    held.unpersist()
    return out
