"""Reports repeated transaction ids while sales are staged.

The stream remembers when each id was last staged. Ids are dealt into buckets, each
with one state that holds its ids as arrays, so that a batch handles thousands of ids
at once. Ids that were not seen for longer than the period are forgotten.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Number of states. It must stay the same while a stream resumes from its checkpoint.
BUCKETS = 1024

REPORTS = "Transaction_ID long, Staged_At timestamp_ntz, Previous_Staged_At timestamp_ntz"


def _reporter(period: dt.timedelta):
    limit = np.timedelta64(period)

    def report(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches))[["Transaction_ID", "Staged_At"]]
        rows["known"] = False
        if state.exists:
            ids, times = state.get
            known = pd.DataFrame({"Transaction_ID": np.frombuffer(ids, "int64"), "Staged_At": np.frombuffer(times, "datetime64[us]"), "known": True})
            rows = pd.concat([known, rows.astype({"Staged_At": "datetime64[us]"})])
        # The remembered time comes first, also before rows that arrive late.
        rows = rows.sort_values(["Transaction_ID", "known", "Staged_At"], ascending=[True, False, True], ignore_index=True)
        rows["Previous_Staged_At"] = rows.groupby("Transaction_ID")["Staged_At"].shift()
        near = (rows["Staged_At"] - rows["Previous_Staged_At"]).abs() <= limit
        last = rows.groupby("Transaction_ID")["Staged_At"].max()
        last = last[last >= last.max() - limit]
        state.update((last.index.to_numpy("int64").tobytes(), last.to_numpy("datetime64[us]").tobytes()))
        yield rows.loc[near & ~rows["known"], ["Transaction_ID", "Staged_At", "Previous_Staged_At"]]

    return report


def repeated_ids(staged: DataFrame, period: dt.timedelta) -> DataFrame:
    """Each streamed row whose id was staged at most ``period`` before, with the time of the row just before it.

    Rows without an id are left out. Batches are expected in the order of ``Staged_At``;
    within a batch the order doesn't matter.
    """
    bucket = F.pmod(F.xxhash64("Transaction_ID"), F.lit(BUCKETS)).alias("bucket")
    rows = staged.where("Transaction_ID is not null").select("Transaction_ID", "Staged_At", bucket)
    return rows.groupBy("bucket").applyInPandasWithState(_reporter(period), REPORTS, "ids binary, times binary", "append", GroupStateTimeout.NoTimeout)


def start_reports(reports: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the reports to ``sink``. A restart goes on from ``checkpoint`` and neither loses nor repeats one."""
    writer = reports.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


REPEATED_IDS_SQL = """
SELECT * FROM (
  SELECT Transaction_ID, Staged_At, lag(Staged_At) OVER (PARTITION BY Transaction_ID ORDER BY Staged_At) AS Previous_Staged_At
  FROM raw_sales WHERE Transaction_ID IS NOT NULL)
WHERE Staged_At <= Previous_Staged_At + INTERVAL 7 DAY
"""
