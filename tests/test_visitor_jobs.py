"""Jobs on visitors, authors and checklists, against SQL over the sample tables and hand-worked cases."""

import datetime as dt

import numpy as np
import pytest

from tessera.operators.asof import value_as_of
from tessera.operators.ranking import ROUNDS, importance
from tessera.plans import checklists, posts, visitors
from tests.compare import assert_same, duck

CASES = [
    ("peak_visitors", visitors.run_peak_visitors, visitors.PEAK_VISITORS_SQL),
    ("unusual_hours", visitors.run_unusual_hours, visitors.UNUSUAL_HOURS_SQL),
    ("author_growth", posts.run_author_growth, posts.AUTHOR_GROWTH_SQL),
    ("species_seen_together", checklists.run_species_seen_together, checklists.SEEN_TOGETHER_SQL),
    ("species_trend", checklists.run_species_trend, checklists.SPECIES_TREND_SQL),
    ("map_tiles", checklists.run_map_tiles, checklists.MAP_TILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, table_dir, name, job, sql):
    assert_same(job(spark, table_dir).collect(), duck(table_dir).execute(sql).fetchall())


def log(spark, requests):
    return spark.createDataFrame([(i, f"{host}\t-\t{time}\tGET\t/\t200\t1") for i, (host, time) in enumerate(requests)], "line_no long, line string")


def test_peaks_of_hours_without_requests(spark):
    """The requests are made up for the test. The last host leaves in an hour in which nobody asks for a page."""
    hour = dt.datetime(2025, 3, 1)
    start = int(hour.replace(tzinfo=dt.timezone.utc).timestamp())
    found = visitors.log_peak_visitors(log(spark, [("a", start + 10), ("a", start + 10), ("b", start + 1810), ("c", start + 3599), ("", start)]))
    at = lambda second: hour + dt.timedelta(seconds=second)
    assert sorted(map(tuple, found.collect())) == [(hour, 2, at(1810)), (at(3600), 2, at(3600))]
    assert visitors.log_peak_visitors(log(spark, [("a", 2**62)])).count() == 0


def test_planted_hours_are_found(spark):
    """Four quiet weeks with one request an hour, one flood and one hour without any; made up for the test."""
    start = 1740787200 - 1740787200 % (7 * 86400)
    requests = [("h", start + 3600 * h) for h in range(4 * 7 * 24) if h != 100] + [("h", start + 3600 * 200 + s) for s in range(50)]
    found = visitors.log_unusual_hours(log(spark, requests)).collect()
    assert sorted((int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp() - start) // 3600, r.requests) for r in found) == [(100, 0), (200, 51)]


def test_hosts_of_day_ranges(spark, table_dir):
    want = {r[0]: r[1:] for r in duck(table_dir).execute(visitors.HOSTS_BY_DAY_RANGE_SQL).fetchall()}
    found = {r[0]: r[1:] for r in visitors.run_hosts_by_day_range(spark, table_dir).collect()}
    assert found.keys() == want.keys()
    assert all(abs(f - w) <= max(0.05 * w, 1 if w < 20 else 0) for day in want for f, w in zip(found[day], want[day]))


def test_day_summaries_may_come_in_parts(spark, tmp_dir):
    day = 86400
    for part in ([("a", 0), ("b", 5)], [("b", 9), ("c", 9), ("a", 8 * day)]):
        visitors.store_daily_hosts(log(spark, part), tmp_dir + "/hosts")
    found = visitors.hosts_in_past_days(spark, tmp_dir + "/hosts", {"week": 7, "fortnight": 14})
    assert sorted(map(tuple, found.collect())) == [(dt.date(1970, 1, 1), 3, 3), (dt.date(1970, 1, 9), 1, 3)]


def test_importance_solves_its_equation(spark):
    """Dead ends, loops, nodes without a way in, and parts that are not connected."""
    random = np.random.default_rng(4)
    links = {(int(a), int(b)) for a, b in random.integers(0, 40, (90, 2)) if a % 5} | {(100, 101), (101, 100), (102, 102)}
    out = {a: sum(s == a for s, _ in links) for a, _ in links}
    nodes = sorted({n for link in links for n in link})
    matrix = np.zeros((len(nodes), len(nodes)))
    for a, b in links:
        matrix[nodes.index(b), nodes.index(a)] = 1 / out[a]
    matrix[:, [n not in out for n in nodes]] = 1 / len(nodes)
    want = np.linalg.solve(np.eye(len(nodes)) - 0.85 * matrix, np.full(len(nodes), 0.15 / len(nodes)))
    found = dict(importance(spark.createDataFrame([(a, b, 1 / out[a]) for a, b in links], "src long, dst long, weight double")).collect())
    assert list(found) and sorted(found) == nodes and sum(found.values()) == pytest.approx(1)
    assert [found[n] for n in nodes] == pytest.approx(want, rel=1e-3)


def test_importance_of_a_well_linked_site_takes_few_rounds(spark, monkeypatch):
    random = np.random.default_rng(5)
    links = {(int(a), int(b)) for a, b in random.integers(0, 300, (2000, 2)) if a % 10}
    out = {a: sum(s == a for s, _ in links) for a, _ in links}
    edges = spark.createDataFrame([(a, b, 1 / out[a]) for a, b in links], "src long, dst long, weight double")
    stored, checkpoint = [], type(edges).checkpoint
    monkeypatch.setattr(type(edges), "checkpoint", lambda self, *args: stored.append(1) or checkpoint(self, *args))
    assert importance(edges).count() == 300
    assert ROUNDS * (len(stored) - 1) <= 36


def test_importance_without_edges(spark):
    assert importance(spark.createDataFrame([], "src string, dst string, weight double")).count() == 0


@pytest.mark.parametrize("length", [1, 7, 1000])
def test_values_as_of_equal_a_plain_search(spark, length):
    """One key holds most rows; many values share a time, and some are null."""
    random = np.random.default_rng(length)
    keys, times = random.choice([1, 1, 1, 2, 3], 300), random.integers(-50, 50, 300)
    values = [(int(k), int(t), i, None if i % 4 == 0 else i) for i, (k, t) in enumerate(zip(keys, times))]
    moments = [(k, t, t % 3) for k in (1, 2, 3, 4) for t in range(-60, 60, 3)]
    found = value_as_of(spark.createDataFrame(values, "k long, at long, tie long, value long"), spark.createDataFrame(moments, "k long, at long, more long"), "k", length)
    want = [(k, t, more, max(((at, tie, v) for key, at, tie, v in values if key == k and at <= t and v is not None), default=(None,))[-1]) for k, t, more in moments]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
