"""Departures by station and hour, kept up to date while trip files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wharf.functions.time import hour_bucket
from wharf.operators.loading import Parser, valid_rows
from wharf.operators.tables import Table
from wharf.plans.trips import TRIP_COLUMNS

DEPARTURES_SCHEMA = T.StructType(
    [
        T.StructField("start_station_id", T.LongType()),
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("departures", T.LongType()),
    ]
)


def count_departures(
    lines: DataFrame, parser: Parser, target: Table, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add the departures of newly arrived trips to ``target``; read them with :func:`departures`.

    ``lines`` is a stream of stage lines. Spark remembers every trip that it has
    counted in the stream's state, so a trip that is sent again, in whatever file and
    however late, adds nothing. The state grows with the number of different trips;
    on large streams keep it on disk (``spark.sql.streaming.stateStore.providerClass``).
    State and progress lie in ``checkpoint``, and each batch is committed under its own
    token, so a restart neither loses nor repeats trips. By default the stream takes
    what has arrived and stops.
    """
    trips = valid_rows(parser(lines), TRIP_COLUMNS).dropDuplicates()

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("start_station_id", hour_bucket(F.col("starttime")).alias("hour")).agg(F.count("*").alias("departures"))
        target.append(counts, token=f"{checkpoint}#{batch_id}")

    stream = trips.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def departures(target: Table) -> DataFrame:
    """The number of trips from each station in each wall-clock hour so far. A missing
    station or hour is a group of its own."""
    return target.read().groupBy("start_station_id", "hour").agg(F.sum("departures").alias("departures"))
