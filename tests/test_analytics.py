"""Test lookup joins and data profiling."""

import random
from datetime import timedelta

from lakewright.plans.analytics import profiles
from lakewright.plans.analytics import sql as expected
from lakewright.plans.analytics.geography import add_geography
from lakewright.sources.datasets import dataset_path
from tests.support import assert_rows, assert_same_rows, at, run_sql, to_tuples


def test_lookup_joins_preserve_row_count_and_reload_tables(frame, own_data, tmp_path):
    seed_path = tmp_path / "nation.csv"
    seed_path.write_text(
        'n_nationkey,n_name,n_regionkey\n1,"A, B",7\n1,Z,7\n2,C,\n,Nowhere,7\n'
    )
    customers = frame("c_nationkey int", (1,), (2,), (3,), (None,))
    for name in ("North", "South"):
        regions_path = dataset_path(
            own_data(region=[dict(r_regionkey=7, r_name=name)]), "region"
        )
        assert_rows(
            add_geography(customers, str(seed_path), regions_path),
            [(1, "A, B", name), (2, "C", None), (3, None, None), (None, None, None)],
        )


def test_cardinality_estimates_are_within_tolerance(spark, own_data, large_data_dir):
    day = at("2025-01-01")
    rows = [dict(event_id=i // 2, user_id="", created_at=day) for i in range(60_000)]
    for data_dir in (
        large_data_dir,
        own_data(raw_user_events=[*rows, dict(event_id=0)]),
    ):
        exact_counts = sorted(to_tuples(run_sql(expected.DISTINCT_KEYS_SQL, data_dir)))
        estimates = sorted(
            to_tuples(profiles.key_cardinality_estimate(spark, data_dir))
        )
        assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
        assert all(
            abs(row[3] - exact[3]) <= 0.05 * exact[3]
            for row, exact in zip(estimates, exact_counts)
        )


def test_late_event_report_handles_ties_and_minute_day_and_epoch_boundaries(
    spark, own_data
):
    rng, rows = random.Random(0), []
    for event_id in range(400):
        offset = timedelta(days=rng.randint(-2, 2), seconds=rng.randint(-90, 90))
        ingested_at = at("1970-01-01") + offset
        delay = rng.choice([None, 0, 5, 6, 20, -30, -90_000 if event_id < 10 else 0])
        created_at = None if delay is None else ingested_at - timedelta(seconds=delay)
        rows.append(
            dict(event_id=event_id, created_at=created_at, ingested_at=ingested_at)
        )
    data_dir = own_data(raw_user_events=rows + rows[:50])
    report = profiles.late_event_report(spark, data_dir).toArrow()
    assert_same_rows(report, run_sql(expected.LATE_EVENTS_SQL, data_dir))
