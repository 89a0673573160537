"""Stored daily totals: loads in turn, late and repeated lines, and repeated loads."""

from __future__ import annotations

from firesieve.sources import daily_totals


def test_a_repeated_load_adds_nothing(spark, scratch):
    # Lines made up for the test; the last load brings a late line and one that was sent before.
    lines = spark.sql("""SELECT timestamp(r) AS recv_ts, timestamp(t) AS ts, status, line FROM VALUES
        ('2026-03-01 10:00', '2026-03-01 09:00', 'deny', 'a'), ('2026-03-01 10:00', '2026-03-01 09:00', 'deny', 'a'),
        ('2026-03-01 11:00', '2026-03-01 09:30', null, 'b'), ('2026-03-02 10:00', '2026-03-02 09:00', 'accept', 'c'),
        ('2026-03-03 10:00', '2026-03-01 08:00', 'deny', 'd'), ('2026-03-03 10:00', '2026-03-02 09:00', 'accept', 'c')
        AS v(r, t, status, line)""")
    want = [("2026-03-01", "2026-03-01", 2, 2, 1), ("2026-03-02", "2026-03-02", 1, 1, 0), ("2026-03-03", "2026-03-01", 1, 3, 2)]
    for _ in range(2):
        daily_totals.add_loads(lines, scratch)
        assert sorted((str(a), str(b), *rest) for a, b, *rest in daily_totals.read_totals(spark, scratch).collect()) == want
