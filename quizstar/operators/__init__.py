"""Reusable warehouse operators, parameterised by column names."""

from quizstar.operators.calendar import date_spine, insert_missing
from quizstar.operators.keys import surrogate_keys
from quizstar.operators.scd1 import scd1_upsert
from quizstar.operators.scd2 import scd2_merge
from quizstar.operators.temporal import point_in_time_join

__all__ = [
    "date_spine",
    "insert_missing",
    "point_in_time_join",
    "scd1_upsert",
    "scd2_merge",
    "surrogate_keys",
]
