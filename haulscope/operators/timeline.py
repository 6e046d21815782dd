"""Skew-tolerant window operations per key: lag, lead, runs and running totals.

A plain ``Window.partitionBy(asset)`` sorts all rows of an asset in one task. Here each key's rows
are first range-partitioned into slices of similar size at sampled boundary rows, and windows are
partitioned by key and slice. A key with few rows has no boundary and is not split; a key with a
third of the table gets a third of the slices, even if all its rows have the same timestamp.

Each boundary row is duplicated into both adjacent slices. Every row's neighbours are therefore
available within a slice, and lag and lead cost one shuffle, as they would with the plain window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from haulscope.functions.clock import seconds_between
from haulscope.operators.skew import get_skew_sample_limit, sample_for_skew

# A row's role in its slice. A boundary row closes one slice, and its copy opens the next.
_INSIDE, _CLOSES, _OPENS = 0, 1, 2


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by the ``key`` columns (empty for a global order) and sorted by ``order``.

    These columns must be non-null, and together they must uniquely identify a row.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous_<column>``: the previous row's value, or null in a key's first row."""
        lag_cols = {
            f"previous_{name}": F.lag(name).over(self._in_slice) for name in columns
        }
        return self._with_neighbour(df, lag_cols, blind_part=_OPENS)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``next_<column>``: the next row's value, or null in a key's last row."""
        lead_cols = {
            f"next_{name}": F.lead(name).over(self._in_slice) for name in columns
        }
        return self._with_neighbour(df, lead_cols, blind_part=_CLOSES)

    def with_running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the named running ``sums`` and ``maxima`` per key, including the current row.

        ``df`` is scanned three times, so materialize it first if it is expensive to compute.
        """
        sums, maxima = sums or {}, maxima or {}
        aggs = {name: F.sum(name) for name in sums} | {
            name: F.max(name) for name in maxima
        }
        prefix_cols = {name: f"_past_{name}" for name in aggs}
        sliced_df = self._slices(df).withColumns({**sums, **maxima})

        prefix_window = (
            Window.partitionBy(*self.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # One row per slice of each key that has a boundary: at most 2 * MAX_SKEW_SAMPLES rows.
        prefix_df = (
            sliced_df.filter(size("_cuts") > 0)
            .groupBy(*self.key, "_slice")
            .agg(*(agg.alias(name) for name, agg in aggs.items()))
            .withColumns(
                {
                    prefix_cols[name]: agg.over(prefix_window)
                    for name, agg in aggs.items()
                }
            )
            .drop(*aggs)
        )
        running_window = _up_to_row(self._in_slice)
        return (
            sliced_df.withColumns(
                {name: agg.over(running_window) for name, agg in aggs.items()}
            )
            .join(broadcast(prefix_df), [*self.key, "_slice"], "left")
            .select(
                *df.columns,
                *(
                    (zeroifnull(name) + zeroifnull(prefix_cols[name])).alias(name)
                    for name in sums
                ),
                *(greatest(name, prefix_cols[name]).alias(name) for name in maxima),
            )
        )

    def runs(
        self,
        df: DataFrame,
        same: str,
        *,
        max_gap_seconds: int | None = None,
        before: Sequence[str] = (),
        first: Sequence[str] = (),
        last: Sequence[str] = (),
        after: Sequence[str] = (),
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of consecutive rows sharing a non-null value in ``same``.

        A row with a null in that column ends the run and is excluded. A run also ends where the
        first ``order`` column, a timestamp, advances by more than ``max_gap_seconds``.

        Besides the key and ``same``, the result has ``readings`` (the run length), the named
        ``sums`` and ``maxima``, ``first_<column>`` and ``last_<column>`` from the run's first and
        last rows, and ``before_<column>`` and ``after_<column>`` from the adjacent rows.
        """
        time_col = self.order[0]

        def lag(name: str) -> Column:
            return F.lag(name).over(self._in_slice)

        def lead(name: str) -> Column:
            return F.lead(name).over(self._in_slice)

        previous_in_run = lag(same) == col(same)
        next_in_run = lead(same) == col(same)
        if max_gap_seconds is not None:
            previous_in_run &= (
                seconds_between(lag(time_col), time_col) <= max_gap_seconds
            )
            next_in_run &= seconds_between(time_col, lead(time_col)) <= max_gap_seconds

        is_original = col("_part") != _OPENS
        flagged_df = self._overlapping_slices(df).withColumns(
            {
                "_starts": is_original & ~previous_in_run.eqNullSafe(True),
                "_ends": (col("_part") != _CLOSES) & ~next_in_run.eqNullSafe(True),
                **{f"before_{name}": lag(name) for name in before},
                **{f"after_{name}": lead(name) for name in after},
            }
        )

        is_run_start = col("_starts")
        is_run_end = col("_ends")
        sum_exprs = {"readings": lit(1), **(sums or {})}
        max_exprs = {
            **{
                f"before_{name}": when(is_run_start, col(f"before_{name}"))
                for name in before
            },
            **{f"first_{name}": when(is_run_start, col(name)) for name in first},
            **{f"last_{name}": when(is_run_end, col(name)) for name in last},
            **{
                f"after_{name}": when(is_run_end, col(f"after_{name}"))
                for name in after
            },
            **(maxima or {}),
        }
        partial_runs = (
            flagged_df.filter(col(same).isNotNull())
            .withColumn(
                "_piece", count_if(is_run_start).over(_up_to_row(self._in_slice))
            )
            .groupBy(*self.key, "_slice", "_piece", same)
            .agg(
                F.max(is_run_start).alias("_starts"),
                F.max(is_run_end).alias("_ends"),
                *(
                    F.sum(when(is_original, value)).alias(name)
                    for name, value in sum_exprs.items()
                ),
                *(F.max(value).alias(name) for name, value in max_exprs.items()),
            )
        )
        return self._join_pieces(partial_runs, same, list(sum_exprs), list(max_exprs))

    def _join_pieces(
        self,
        partial_runs: DataFrame,
        same: str,
        sum_cols: list[str],
        max_cols: list[str],
    ) -> DataFrame:
        """Merge the partial aggregates of runs that cross a slice boundary.

        Only these are shuffled to a single partition per key, and each slice has at most two of
        them. Complete runs remain partitioned by slice.
        """
        merge_window = Window.partitionBy(*self.key, "_whole_in").orderBy(
            "_slice", "_piece"
        )
        return (
            partial_runs.withColumn(
                "_whole_in", when(col("_starts") & col("_ends"), col("_slice"))
            )
            .withColumn("_run", count_if("_starts").over(_up_to_row(merge_window)))
            .groupBy(*self.key, "_whole_in", "_run", same)
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                *(F.max(name).alias(name) for name in max_cols),
            )
            .drop("_whole_in", "_run")
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_slice").orderBy(*self.order)

    def _with_neighbour(
        self, df: DataFrame, neighbour_cols: dict[str, Column], blind_part: int
    ) -> DataFrame:
        """Add lag or lead columns, dropping the boundary row copy whose slice lacks that neighbour."""
        return (
            self._overlapping_slices(df)
            .withColumns(neighbour_cols)
            .filter(col("_part") != blind_part)
            .select(*df.columns, *neighbour_cols)
        )

    def _slices(self, df: DataFrame) -> DataFrame:
        """Add ``_cuts`` (the key's sorted boundaries) and ``_slice`` (how many precede the row)."""
        # For a global order, join on a zero the optimizer cannot constant-fold to keep a hash join.
        join_keys = list(self.key) or ["_everything"]
        positioned_df = df.withColumns(
            {"_position": struct(*self.order), "_everything": F.hash(*self.order) % 1}
        )
        boundaries = (
            sample_for_skew(
                positioned_df, [*self.key, *self.order], [*join_keys, "_position"]
            )
            .groupBy(join_keys)
            .agg(sort_array(collect_list("_position")).alias("_cuts"))
        )
        positioned_df = positioned_df.join(
            broadcast(boundaries), join_keys, "left"
        ).withColumn("_slice", lit(0))

        # Binary search with one projection per bit. A higher-order function over the array would
        # fall out of codegen and copy the array into every row.
        for bit in reversed(range(get_skew_sample_limit(df.sparkSession).bit_length())):
            step = 2**bit
            slice_expr = (
                f"_slice + if(get(_cuts, _slice + {step - 1}) < _position, {step}, 0)"
            )
            positioned_df = positioned_df.withColumn("_slice", expr(slice_expr))
        return positioned_df

    def _overlapping_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` and ``_part``, and copy each boundary row to the start of the next slice."""
        roles_expr = f"if(get(_cuts, _slice) = _position, array({_CLOSES}, {_OPENS}), array({_INSIDE}))"
        return (
            self._slices(df)
            .select(*df.columns, "_slice", explode(expr(roles_expr)).alias("_part"))
            .withColumn("_slice", col("_slice") + (col("_part") == _OPENS).cast("int"))
        )


def _up_to_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


# Per-asset timelines: history in event-time order, and live records in arrival order.
ASSET_HISTORY = Timeline(key=("asset_id",), order=("event_time", "reading_id"))
ASSET_ARRIVALS = Timeline(key=("asset_id",), order=("arrived_at", "msg_offset"))
