"""Incremental, exactly-once loading of a growing table."""

from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aqcast.operators.ordering import compute_slice_bounds
from aqcast.settings import MAX_ROWS_PER_STEP
from aqcast.sources.folders import checkpointed
from aqcast.sources.store import Store


class ProcessedIdLedger:
    """Tracks the row IDs that a job has loaded from a table, stored in ``loaded/<name>``.

    A row is new if its ID is not in the ledger, even if higher IDs have already been loaded.
    """

    def __init__(self, store: Store, name: str, id_col: str):
        self._ids = store.table(f"loaded/{name}", f"{id_col} bigint")
        self._row_id = id_col

    def increments(
        self,
        df: DataFrame,
        order_col: Column,
        completed: Collection[str],
        n_increments: int,
        max_rows: int = MAX_ROWS_PER_STEP,
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield ``(name, DataFrame)`` for each increment of new rows, by ascending ``order_col``.

        Each increment is recorded before it is yielded. One that was interrupted, and is therefore
        missing from ``completed``, is replayed first with the same rows.
        """
        commits = self._ids.commits()
        for name in commits:
            if name not in completed:
                yield name, self._with_ids(df, self._ids.read_commit(name))
        if commits:
            new_ids_df = df.select(self._row_id).join(
                self._ids.read(), self._row_id, "left_anti"
            )
            df = self._with_ids(df, checkpointed(new_ids_df))
        for bounds in compute_slice_bounds(df, order_col, n_increments, max_rows):
            name = self._ids.next_number()
            increment_df = df.where(order_col.between(*bounds))
            self._ids.commit(increment_df, name)
            yield name, increment_df

    def _with_ids(self, df: DataFrame, ids_df: DataFrame) -> DataFrame:
        """Filter to the given IDs, without reading payloads outside their min/max range."""
        row_id = col(self._row_id)
        in_range_df = df.where(
            row_id.between(*ids_df.agg(F.min(row_id), F.max(row_id)).first())
        )
        return in_range_df.join(ids_df, self._row_id, "left_semi").select(*df.columns)
