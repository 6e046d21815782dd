"""An output table whose latest rows remain provisional until stream time advances past them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulscope.session import cached, run_concurrently
from haulscope.streaming.job import StreamJob


def latest_arrival_time(records: DataFrame) -> Column:
    """Return a micro-batch's latest arrival time as a scalar subquery; null for an empty batch."""
    return records.agg(F.max("arrived_at")).scalar()


class FinalizingTable:
    """Keeps open rows as state and appends each row to the output table once it is final.

    Open rows are also published provisionally in the next micro-batch's directory, which that batch
    overwrites. ``present`` converts rows from ``open_schema`` to the output schema.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        open_schema: str | None = None,
        present: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = job.table(name, schema)
        self._open = job.snapshot(f"state/{name}", open_schema or schema)
        self._present = present

    def left_open(self, batch_id: int) -> DataFrame:
        """Return the rows that were still open before this micro-batch."""
        return self._open.read(before=batch_id)

    def write(self, df: DataFrame, is_final: Column, batch_id: int) -> None:
        """Write a micro-batch's rows: all previously open rows, with updates, plus new rows."""
        with cached(df.withColumn("_settled", is_final.eqNullSafe(True))) as flagged_df:
            final_df = flagged_df.filter("_settled")
            open_df = flagged_df.filter("NOT _settled")
            run_concurrently(
                df.sparkSession,
                lambda: self._table.write(self._present(final_df), batch_id),
                lambda: self._table.write(self._present(open_df), batch_id + 1),
                lambda: self._open.write(open_df, batch_id),
            )

    def read(self) -> DataFrame:
        """Return all rows, both final and open."""
        return self._table.read()
