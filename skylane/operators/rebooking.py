"""Other flights for the passengers of cancelled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylane.operators.connections import clock_minutes

#: Later than any arrival.
NEVER = np.iinfo(np.int32).max


def timetable(raw: DataFrame) -> DataFrame:
    """The flights worth taking, by date, origin and dest: of all that leave no earlier, none
    arrives as early. ``leaves`` and ``lands`` are minutes, ``arrival`` is the clock number."""
    usable = raw.where("dep_delay_new IS NOT NULL AND arr_delay_new IS NOT NULL AND crs_arr_time > crs_dep_time")
    first = usable.groupBy("fl_date", "origin", "dest", clock_minutes("crs_dep_time").alias("leaves")).agg(F.min("crs_arr_time").alias("arrival"))
    later = Window.partitionBy("fl_date", "origin", "dest").orderBy(F.desc("leaves")).rowsBetween(Window.unboundedPreceding, -1)
    earliest_later = F.min("arrival").over(later)
    kept = first.withColumn("rest", earliest_later).where("rest IS NULL OR arrival < rest").drop("rest")
    return kept.withColumn("lands", clock_minutes("arrival"))


def earliest_trips(flights: pa.Table, asked: pa.Table, most_flights: int, change: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``asked`` (``origin``, ``dest``, ``start``), the earliest arrival over
    ``flights`` of one day, NEVER without a trip, and the fewest flights that reach it.

    The search goes back from one dest at a time. A table has the earliest arrival there for every
    airport and departure minute, first over one flight, then over one more each time."""
    airports = pc.unique(pa.chunked_array([*flights["origin"].chunks, *flights["dest"].chunks], flights["origin"].type))
    number = lambda column: pc.fill_null(pc.index_in(column, value_set=airports), -1).to_numpy()
    origin, dest, leaves, lands, arrival = number(flights["origin"]), number(flights["dest"]), *(flights[c].to_numpy() for c in ("leaves", "lands", "arrival"))
    minutes = np.unique(leaves)
    width = len(minutes) + 1  # the last column is for those who come too late for any flight
    place = origin * width + np.searchsorted(minutes, leaves)
    order = np.argsort(place)
    place, dest, arrival = place[order], dest[order], arrival[order]
    onward = dest * width + np.searchsorted(minutes, lands[order] + change)
    places, firsts = np.unique(place, return_index=True)
    by_dest = np.argsort(dest, kind="stable")
    ends = np.searchsorted(dest[by_dest], np.arange(len(airports) + 1))

    best, fewest = np.full(len(asked), NEVER, np.int32), np.zeros(len(asked), np.int32)
    start = number(asked["origin"]) * width + np.searchsorted(minutes, asked["start"].to_numpy())
    goals = np.where(start < 0, -1, number(asked["dest"]))
    for goal in np.unique(goals[goals >= 0]):
        rows = np.flatnonzero(goals == goal)
        last = by_dest[ends[goal]:ends[goal + 1]]
        table = np.full(len(airports) * width, NEVER, np.int32)
        table[place[last]] = arrival[last]
        for n in range(1, most_flights + 1):
            if n > 1:
                after = np.minimum.reduceat(table[onward], firsts)
                table = np.full(len(airports) * width, NEVER, np.int32)
                table[places] = after
            by_minute = table.reshape(-1, width)[:, ::-1]
            np.minimum.accumulate(by_minute, axis=1, out=by_minute)
            found = table[start[rows]]
            better = found < best[rows]
            best[rows[better]], fewest[rows[better]] = found[better], n
    return best, fewest


def rebook_cancelled(raw: DataFrame, most_flights: int = 3, change: int = 45) -> DataFrame:
    """For every cancelled departure (fl_date, origin, dest, crs_dep_time), the earliest
    ``arrival`` at its dest on that day over at most ``most_flights`` others, and the fewest
    ``flights`` that reach it. Both are null if there is none. Changing takes ``change`` minutes.

    Days are searched apart from each other. A day's timetable has at most one flight for each
    route and minute, however many rows there are."""
    cancelled = raw.where("dep_delay_new IS NULL AND crs_dep_time IS NOT NULL").select("fl_date", "origin", "dest", "crs_dep_time").distinct()
    asked = cancelled.withColumn("start", clock_minutes("crs_dep_time"))

    def search(flights: pa.Table, asked: pa.Table) -> pa.Table:
        best, fewest = earliest_trips(flights, asked, most_flights, change)
        none = best == NEVER
        return asked.select(["fl_date", "origin", "dest", "crs_dep_time"]).append_column(
            "arrival", pa.array(best, mask=none)).append_column("flights", pa.array(fewest, mask=none))

    flights = timetable(raw).dropna(subset=["fl_date", "origin", "dest"])
    return flights.groupBy("fl_date").cogroup(asked.groupBy("fl_date")).applyInArrow(
        search, "fl_date date, origin string, dest string, crs_dep_time int, arrival int, flights int")
