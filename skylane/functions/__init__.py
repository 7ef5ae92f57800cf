"""Column expressions shared by the jobs. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from skylane.functions.columns import (
    delay_class,
    departure_hour,
    flight_id,
    is_complete,
    lowercase,
)

__all__ = ["delay_class", "departure_hour", "flight_id", "is_complete", "lowercase"]
