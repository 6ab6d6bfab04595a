"""Small tables of document ids that large ones are joined with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize, work_path

#: Id tables of up to so many rows (at most some tens of MB) are sent to every task; larger ones meet the documents in a shuffle.
SENT_ROWS = 1_000_000


def id_table(ids: DataFrame) -> DataFrame:
    """Write a table of ids and read it back, marked for broadcast if it is small, so that joining it moves no text."""
    ids = materialize(ids, work_path(ids.sparkSession, "ids"))
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids
