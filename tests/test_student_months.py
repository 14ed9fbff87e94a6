"""The monthly snapshot fact compared with counting month by month."""

from __future__ import annotations

import datetime as dt
import random

from quizstar.plans.student_months import load_fact_student_month


def test_snapshots_match_a_month_by_month_count(spark, tmp_path):
    rng = random.Random(6)
    day = lambda: rng.choice([None, dt.datetime(1999, 12, 31)] + [dt.datetime(2023, 11, 1) + dt.timedelta(hours=rng.randrange(4000)) for _ in range(9)])
    students = [(i, None if i == 3 else dt.date(2023, 12, 1 + i)) for i in range(9)]
    enrolled = [(i, rng.randrange(10), rng.choice([None, 1, 2, 3]), day()) for i in range(60)]
    attempts = [(i, rng.randrange(1, 10), rng.randrange(5), day(), rng.choice([None, 59, 60])) for i in range(80)]
    attempts += attempts[:20]
    got = load_fact_student_month(
        spark.createDataFrame(students, "student_id long, signup_date date"),
        spark.createDataFrame(enrolled, "enrollment_id long, student_id long, course_id long, enrolled_at timestamp_ntz"),
        spark.createDataFrame(attempts, "attempt_id long, student_id long, quiz_id long, attempt_date timestamp_ntz, score int"),
        str(tmp_path / "warehouse"))

    number = lambda at: None if at is None or at.year < 2000 else 12 * at.year + at.month - 1
    known = {s for s, _ in students}
    joined = [(s, number(at)) for s, at in students]
    enrolled = [(s, number(at), c) for _, s, c, at in enrolled if s in known and number(at)]
    attempts = [(s, number(at), score) for _, s, _, at, score in dict.fromkeys(attempts) if s in known and number(at)]
    seen = [(r[0], r[1]) for r in (*joined, *enrolled, *attempts) if r[1]]
    expected = []
    for s in sorted({s for s, _ in seen}):
        for m in range(min(x for k, x in seen if k == s), max(x for _, x in seen) + 1):
            mine = [(x, score) for k, x, score in attempts if k == s and x <= m]
            now = [score for x, score in mine if x == m]
            expected.append((
                s, f"{m // 12}-{m % 12 + 1:02}", sum(k == s and x == m for k, x, _ in enrolled), len(now),
                sum((score or 0) >= 60 for score in now), len({c for k, x, c in enrolled if k == s and x <= m and c}),
                len(mine), m - max(x for x, _ in mine) if mine else None))
    assert sorted(map(tuple, got.collect())) == expected
