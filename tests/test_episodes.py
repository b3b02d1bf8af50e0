"""Failure episodes against a search by hand."""

import random
from datetime import datetime, timedelta, timezone

from feedsync import jobs
from feedsync.operators.episodes import failure_episodes
from tests.conftest import data_dir

START = datetime(2025, 6, 1, 22, tzinfo=timezone.utc)


def by_hand(errors, log):
    found = {}
    for url, at in errors:
        ends = [saved for u, checksum, saved in log if u == url and checksum and saved >= at]
        found.setdefault((url, min(ends, default=None)), []).append(at)
    return sorted(((url, min(times), max(times), len(times), end) for (url, end), times in found.items()), key=str)


def utc(row):
    return tuple(v.replace(tzinfo=timezone.utc) if isinstance(v, datetime) and v.tzinfo is None else v for v in row)


def test_episodes_match_a_search_by_hand(spark):
    rng = random.Random(6)
    moment = lambda: START + timedelta(hours=rng.randrange(120))
    errors = [(rng.choice("aaaabc"), moment()) for _ in range(200)] + [("never", START), ("never", START)]
    log = [(rng.choice("abd"), rng.choice(("x", "", None)), moment()) for _ in range(40)]
    log += [("c", "x", START + timedelta(days=30)), ("a", "x", errors[0][1]), log[0]]
    got = failure_episodes(
        spark.createDataFrame(errors, "url string, logged_at timestamp"), spark.createDataFrame(log, "url string, checksum string, saved_at timestamp")
    )
    assert sorted(map(utc, got.collect()), key=str) == by_hand(errors, log)


def test_errors_add_up_and_episodes_do_not_overlap(spark):
    folder = data_dir("sf0.01")
    episodes = jobs.failure_episodes(spark, folder).orderBy("url", "first_error_at").collect()
    assert sum(e.errors for e in episodes) == jobs.error_log_scan(spark, folder).count()
    for one, two in zip(episodes, episodes[1:], strict=False):
        if one.url == two.url:
            assert one.recovered_at is not None and one.recovered_at < two.first_error_at
