"""Tests comparing fleet warehouse jobs with sequential reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from tests.builders import day, make_daily_metrics, create_df
from tests.compare import assert_rows, collect_rows
from tests.faults import SimulatedJobFailure, count_spark_jobs, stop_at
from tripflow import files
from tripflow.operators.history import build_metrics_history
from tripflow.operators.incremental import compute_revenue_metrics
from tripflow.operators.loads import get_latest_metrics
from tripflow.operators.replay import resolve_load_statuses
from tripflow.plans import fleets, publishing
from tripflow.queries.common import read_fleet_rows_and_loads
from tripflow.queries.fleets import fleet_load_replay
from tripflow.schemas import FLEET_DAILY, FLEET_DAY, FLEET_LOAD


def replay_sequentially(target_df, loads_df):
    """Merge loads one at a time, in order, and return the final rows and each load's status."""
    table = defaultdict(list)
    loads = defaultdict(list)
    statuses = []
    for fleet, *row in collect_rows(target_df):
        table[fleet].append((*row, None))
    for fleet, load_no, *row in collect_rows(loads_df):
        loads[fleet, load_no].append((*row, load_no))
    for (fleet, load_no), rows in sorted(loads.items()):
        existing_dates = {row[0] for row in table[fleet]} - {None}
        is_rejected = any(
            n > 1 and date in existing_dates
            for date, n in Counter(r[0] for r in rows).items()
        )
        statuses.append((fleet, load_no, "refused" if is_rejected else "applied"))
        if not is_rejected:
            updates = {row[0]: row for row in rows if row[0] in existing_dates}
            table[fleet] = [updates.get(row[0], row) for row in table[fleet]]
            table[fleet] += [row for row in rows if row[0] not in existing_dates]
    return [(fleet, *row) for fleet, rows in table.items() for row in rows], statuses


def test_replay_matches_sequential_merge(spark, any_dir):
    expected, _ = replay_sequentially(*read_fleet_rows_and_loads(spark, any_dir))
    assert_rows(fleet_load_replay(spark, any_dir), expected)


@pytest.mark.usefixtures("without_broadcasts")
def test_replay_resolves_interdependent_loads(spark, warehouse):
    rng = random.Random(3)
    chained_loads = [
        (0, n, day(d), *make_daily_metrics(n + 0.5))
        for n in range(5)
        for d in (n, n, n + 1)
    ]
    random_loads = [
        (
            fleet,
            load_no,
            rng.choice([None, *map(day, range(7))]),
            *make_daily_metrics(rng.random()),
        )
        for fleet in range(1, 80)
        for load_no in range(5)
        for _ in range(rng.randint(0, 4))
    ]
    existing_rows = [
        (fleet, day(rng.randrange(7)), *make_daily_metrics(1.0))
        for fleet in range(1, 40)
    ] * 2
    target_df = create_df(spark, existing_rows, FLEET_DAILY)
    loads_df = create_df(spark, chained_loads + random_loads, FLEET_LOAD)
    expected, expected_statuses = replay_sequentially(target_df, loads_df)

    fleets.get_replayed_table(warehouse).create(target_df)
    assert_rows(fleets.replay_loads(warehouse, loads_df), expected)
    assert_rows(
        fleets.get_replayed_table(warehouse).read_log(fleets.LOAD_STATUS_SCHEMA),
        expected_statuses,
    )


def test_load_is_applied_exactly_once_after_a_crash(spark, warehouse):
    null_date_load = create_df(
        spark, [(1, 1, None, *make_daily_metrics(5.0))], FLEET_LOAD
    )
    fleets.get_replayed_table(warehouse).create(create_df(spark, [], FLEET_DAILY))
    with stop_at(files, "touch"), pytest.raises(SimulatedJobFailure):
        fleets.replay_loads(warehouse, null_date_load)
    for _ in range(2):
        assert_rows(
            fleets.replay_loads(warehouse, null_date_load),
            [(1, None, *make_daily_metrics(5.0), 1)],
        )


def test_rejected_load_is_logged_even_if_nothing_is_applied(spark, warehouse):
    table = fleets.get_replayed_table(warehouse)
    table.create(create_df(spark, [(1, day(1), *make_daily_metrics(1.0))], FLEET_DAILY))
    original_folders = table.folders()
    fleets.replay_loads(
        warehouse,
        create_df(spark, [(1, 7, day(1), *make_daily_metrics(2.0))] * 2, FLEET_LOAD),
    )
    assert_rows(table.read_log(fleets.LOAD_STATUS_SCHEMA), [(1, 7, "refused")])
    assert table.folders() == original_folders


def test_fleet_with_duplicate_merge_keys_is_reported_without_blocking_others(
    spark, warehouse
):
    existing_rows = [(fleet, day(1), *make_daily_metrics(1.0)) for fleet in (1, 2)]
    incoming_rows = [
        (fleet, 1, day(1), *make_daily_metrics(2.0)) for fleet in (1, 1, 2)
    ]
    fleets.get_fleet_table(warehouse).replace(
        create_df(spark, existing_rows, FLEET_DAILY)
    )
    result = fleets.sync_newest_loads(
        warehouse, create_df(spark, incoming_rows, FLEET_LOAD)
    )
    assert_rows(result.refused_fleets, [(1, 1, day(1))])
    assert_rows(
        fleets.get_fleet_table(warehouse).read(),
        [existing_rows[0], (2, day(1), *make_daily_metrics(2.0))],
    )


def test_history_tracks_a_day_updated_by_many_loads(spark):
    rng = random.Random(4)
    updates = [
        (
            fleet,
            load_index * 3,
            day(1),
            *make_daily_metrics(rng.choices([1.0, 2.0, None], weights)[0]),
        )
        for fleet, weights in enumerate([(1, 1, 1), (50, 1, 1), (1, 0, 0)])
        for load_index in range(600)
    ]
    target_df = create_df(
        spark,
        [(fleet, day(1), *make_daily_metrics(1.0)) for fleet in (1, 2, 3)],
        FLEET_DAILY,
    )
    loads_df = create_df(spark, updates, FLEET_LOAD)
    expected = []
    for fleet in range(4):
        states = [(None, 1.0)] * (fleet > 0) + [
            (row[1], row[-1]) for row in updates if row[0] == fleet
        ]
        version_starts = [
            next(run) for _, run in groupby(states, lambda state: state[1])
        ]
        for version, ((valid_from, revenue), (valid_to, _)) in enumerate(
            pairwise([*version_starts, (None, None)]), 1
        ):
            expected.append(
                (
                    fleet,
                    day(1),
                    version,
                    *make_daily_metrics(revenue),
                    valid_from,
                    valid_to,
                )
            )
    assert_rows(build_metrics_history(target_df, loads_df), expected)


def test_incremental_metrics_match_full_rebuild(spark, warehouse, odd_dir):
    target_df, loads_df = read_fleet_rows_and_loads(spark, odd_dir)
    fleets.build_revenue_metrics(warehouse, target_df)
    assert not fleets.update_revenue_metrics(warehouse, loads_df).isEmpty()

    latest = get_latest_metrics(
        target_df.unionByName(loads_df, allowMissingColumns=True)
    )
    rebuilt = compute_revenue_metrics(latest.select(*FLEET_DAY, "total_revenue"))
    assert_rows(fleets.get_revenue_table(warehouse).read(), rebuilt)
    assert fleets.update_revenue_metrics(warehouse, loads_df).isEmpty()


def test_spark_job_count_is_independent_of_load_chain_length(spark):
    def count_jobs_for_chain(chain_length):
        chained_loads = [
            (0, n, day(d), *make_daily_metrics(1.0))
            for n in range(chain_length)
            for d in (n, n, n + 1)
        ]
        target_df = create_df(spark, [], FLEET_DAILY)
        loads_df = create_df(spark, chained_loads, FLEET_LOAD)
        return count_spark_jobs(
            spark, lambda: resolve_load_statuses(target_df, loads_df)
        )

    assert count_jobs_for_chain(50) == count_jobs_for_chain(2)


def test_only_fresh_and_complete_fleets_are_published(spark, warehouse):
    nan = float("nan")
    existing_rows = [
        (1, day(1), *make_daily_metrics(1.0, None)),
        (2, day(0), *make_daily_metrics(2.0)),
        (3, None, *make_daily_metrics(3.0)),
    ]
    incoming_rows = [
        (1, 1, day(1), *make_daily_metrics(9.0)),
        (1, 2, day(1), *make_daily_metrics(4.0)),
        (1, 2, day(1), *make_daily_metrics(nan)),
    ]
    incoming_rows += [
        (4, 1, day(1), *make_daily_metrics(5.0)),
        (4, 1, day(2), *make_daily_metrics(5.0, None)),
    ]
    fleets.get_fleet_table(warehouse).replace(
        create_df(spark, existing_rows, FLEET_DAILY)
    )
    for _ in range(2):
        result = publishing.merge_and_publish(
            warehouse, create_df(spark, incoming_rows, FLEET_LOAD), day(5001)
        )
        assert_rows(
            result.withheld,
            [(2, "stale"), (3, "stale and incomplete"), (4, "incomplete")],
        )
        assert_rows(
            publishing.get_published_table(warehouse).read(),
            [(1, day(1), *make_daily_metrics(4.0))],
        )
        assert fleets.get_fleet_table(warehouse).read().count() == 5
