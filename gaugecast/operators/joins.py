"""Joins of big row sets to small keyed tables (one row per station, bucket or model).

Such tables grow with the number of stations, not with the readings, but their
size is only known once they are computed.  ``stored_side`` writes one to a new
folder of the shared checkpoint folder and looks at what was written: up to
``BROADCAST_BYTES`` the table goes whole to every executor, so that the big row
set stays where it is; a larger one is shuffled unless it is below
``spark.sql.autoBroadcastJoinThreshold``.  Every call computes the table anew, so
it never lags behind its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.operators.materialize import read_stored, store, stored_bytes

#: Compressed bytes of a side table that moves less than the rows it joins would: some 500,000 stations with a few numbers each.
BROADCAST_BYTES = 32 << 20


def stored_side(small: DataFrame) -> DataFrame:
    folder = store(small)
    side = read_stored(small, folder)
    return F.broadcast(side) if stored_bytes(small.sparkSession, folder) <= BROADCAST_BYTES else side
