"""Connections between flights of one carrier at an airport, and those that a late arrival breaks.

Pairs of flights are counted without being formed. Each arrival asks how many departures there are
up to the ends of its connection time, and a running count of the day's departures answers. A day
has few different minutes, so a running count is short however many flights an airport has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylane.operators.cleaning import drop_incomplete
from skylane.schemas import RAW, names

#: Flights that one task counts at a time, so that its memory doesn't grow with the table.
FLIGHTS_PER_TASK = 100_000


def clock_minutes(clock: str) -> Column:
    """Minutes since midnight of an HHMM number."""
    return F.expr(f"CAST({clock} DIV 100 * 60 + {clock} % 100 AS long)")


def missed_connections(raw: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """``connections``, ``missed`` and ``missed_share`` per ``hub``.

    A connection is an arrival and a departure of one carrier on one date, ``shortest`` to ``longest``
    minutes apart as scheduled, that does not lead back to where the arrival came from. Arrivals
    scheduled before their own departure time land the next day and have none. Incomplete rows are
    left out and repeated rows count once."""
    tasks = 1 + raw.count() // FLIGHTS_PER_TASK
    # Both directions of a route lie together, so that only the hubs' minutes are shuffled again.
    route = ["carrier", "fl_date", "one_end", "other_end"]
    flights = drop_incomplete(raw.select(names(RAW))).withColumns(
        {"one_end": F.least("origin", "dest"), "other_end": F.greatest("origin", "dest")}).repartition(tasks, *route).distinct()
    landed, late = clock_minutes("crs_arr_time"), F.least(F.lit(longest), F.ceil("arr_delay_new") - 1)
    breaks = late >= shortest

    def event(hub, minute, departures=0, offered=0, broken=0):
        numbers = {"minute": minute, "departures": departures, "offered": offered, "broken": broken}
        return F.struct(F.col(hub).alias("hub"), *[
            (v if isinstance(v, Column) else F.lit(v)).cast("long").alias(k) for k, v in numbers.items()])

    leaves = event("origin", clock_minutes("crs_dep_time"), departures=1)
    asks = F.array(event("dest", landed + longest, offered=1),
                   event("dest", landed + late, broken=F.when(breaks, 1).otherwise(0)),
                   event("dest", landed + shortest - 1, offered=-1, broken=F.when(breaks, -1).otherwise(0)))
    same_day = F.col("crs_arr_time") > F.col("crs_dep_time")
    events = flights.select(*route, F.inline(F.when(same_day, F.array_append(asks, leaves)).otherwise(F.array(leaves))))

    def answered(column, place):
        return F.col(column) * F.sum("departures").over(Window.partitionBy(*place).orderBy("minute"))

    def add_up(rows, place, *columns):
        return rows.groupBy(*place).agg(*[F.sum(c).alias(c) for c in columns])

    # Once for each other airport alone, the ways back, and once for all together, less the ways back.
    way, day, numbers = [*route, "hub"], ["carrier", "fl_date", "hub"], ["departures", "offered", "broken"]
    by_way = add_up(events, [*way, "minute"], *numbers).select("*", answered("offered", way).alias("back"), answered("broken", way).alias("missed_back"))
    by_day = add_up(by_way, [*day, "minute"], *numbers, "back", "missed_back")
    hubs = add_up(by_day.select("hub", (answered("offered", day) - F.col("back")).alias("connections"),
                                (answered("broken", day) - F.col("missed_back")).alias("missed")), ["hub"], "connections", "missed")
    return hubs.where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections"))
