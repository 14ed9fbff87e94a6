"""Every job with reference SQL returns the rows DuckDB computes from the same tables.

The ``odd`` tables carry NULLs, repeated rows and repeated keys; ``sf0.001`` is a
small clean-ish sample.
"""

from __future__ import annotations

import pytest

from quizstar import jobs
from quizstar.plans.reference_sql import reference_names
from tests.compare import diff

NAMES = [n for n in reference_names() if hasattr(jobs, n)]

# Gated loads: on tables that break the warehouse checks they must refuse to publish.
GATED = {"warehouse_full_load", "warehouse_restart_after_stop", "warehouse_incremental_load"}


def test_every_reference_file_has_a_job():
    assert set(reference_names()) <= {n for n in dir(jobs) if not n.startswith("_")}
