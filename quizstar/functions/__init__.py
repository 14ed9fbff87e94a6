"""Column expressions shared by loads and reports (all JVM-side, no UDFs)."""

from quizstar.functions.exact import exact_mean, exact_pct, exact_ratio, exact_round
from quizstar.functions.dates import cohort_label, date_key, date_of_key, time_band

__all__ = [
    "cohort_label",
    "date_key",
    "date_of_key",
    "exact_mean",
    "exact_pct",
    "exact_ratio",
    "exact_round",
    "time_band",
]
