"""Rankings and exact quantiles that never sort a large group's rows in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc_nulls_last, floor, when

from haulscope.operators.skew import Lookup
from haulscope.operators.timeline import Timeline
from haulscope.session import materialize


def filter_top_ranks(
    df: DataFrame, value_col: str, max_rank: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``rank`` by descending value is at most ``max_rank``.

    Ties share a rank. Spark also applies the limit before the shuffle, so each task shuffles only
    its own top rows.
    """
    window = Window.partitionBy(*within).orderBy(desc_nulls_last(value_col))
    return df.withColumn("rank", F.rank().over(window)).filter(col("rank") <= max_rank)


def top_n_per_group(
    df: DataFrame, order_by: Sequence[Column | str], n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group under a total order, numbered in ``position``."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(col("position") <= n)


def with_rank(df: DataFrame, value_col: str, within: Sequence[str] = ()) -> DataFrame:
    """Add each row's ``rank`` within its group, ordered by a non-null value descending.

    Avoids sending a large group or a frequent value to a single task. ``df`` is read twice.
    """
    value_counts = materialize(
        df.groupBy(*within, value_col).agg(count("*").alias("_tied"))
    )
    cumulative = Timeline(key=tuple(within), order=("_down",)).with_running(
        value_counts.withColumn("_down", -col(value_col)), {"_so_far": col("_tied")}
    )
    rank = (col("_so_far") - col("_tied") + 1).cast("int")
    ranks = Lookup(
        cumulative.select(*within, value_col, rank.alias("rank")), [*within, value_col]
    )
    return ranks.attach(df, "inner").select(*df.columns, "rank")


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``n``, the total ``count`` per key, and the cumulative count used by :func:`value_at`.

    Only each key's distinct values are sorted, regardless of how many rows they represent.
    """
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "_through": F.sum("count").over(window.orderBy(value_col)),
            "n": F.sum("count").over(window),
        }
    )


def value_at(value_col: str, index: Column) -> Column:
    """Return an aggregate expression for the value at a zero-based index in a key's sort order."""
    return F.min(when(col("_through") > index, col(value_col)))


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's non-null count ``n`` and quantiles, interpolated at ``p * (n - 1)``."""

    def quantile(p: float) -> Column:
        index = (col("n") - 1) * p
        low, high = (
            value_at(value_col, fn(index)).cast("double") for fn in (floor, ceil)
        )
        return low + (high - low) * (index - floor(index))

    histogram = df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    return (
        with_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys, "n")
        .agg(*(quantile(p).alias(name) for name, p in quantiles.items()))
    )
