import random
from collections import Counter

import pytest

from tessera.plans import logs
from tests.compare import assert_same, duck

CASES = [
    ("count_by_code", logs.run_count_by_code, logs.LOG_COUNT_BY_CODE_SQL),
    ("bytes_by_code", logs.run_bytes_by_code, logs.LOG_BYTES_BY_CODE_SQL),
    ("bytes_for_code", logs.run_bytes_for_code, logs.LOG_BYTES_FOR_CODE_SQL),
    ("time_filter_count", logs.run_time_filter_count, logs.LOG_TIME_FILTER_COUNT_SQL),
    ("avg_bytes_by_code", logs.run_avg_bytes_by_code, logs.LOG_AVG_BYTES_BY_CODE_SQL),
    ("count_matching_lines", logs.run_count_matching_lines, logs.COUNT_MATCHING_LINES_SQL),
    ("filter_by_code", logs.run_filter_by_code, logs.LOG_FILTER_BY_CODE_SQL),
    ("parse", logs.run_parse, logs.PARSE_ACCESS_LOG_SQL),
    ("hourly_traffic", logs.run_hourly_traffic, logs.LOG_HOURLY_TRAFFIC_SQL),
    ("top_hosts", logs.run_top_hosts, logs.LOG_TOP_HOSTS_SQL),
    ("top_missing_urls", logs.run_top_missing_urls, logs.LOG_TOP_MISSING_URLS_SQL),
    ("error_rate_by_day", logs.run_error_rate_by_day, logs.LOG_ERROR_RATE_BY_DAY_SQL),
    ("status_class_summary", logs.run_status_class_summary, logs.LOG_STATUS_CLASS_SUMMARY_SQL),
    ("daily_unique_hosts", logs.run_daily_unique_hosts, logs.LOG_DAILY_UNIQUE_HOSTS_SQL),
    ("page_transitions", logs.run_page_transitions, logs.LOG_PAGE_TRANSITIONS_SQL),
    ("sessions", logs.run_sessions, logs.LOG_SESSIONS_SQL),
    ("daily_server_totals", logs.run_daily_server_totals, logs.LOG_DAILY_SERVER_TOTALS_SQL),
    ("repeated_lines", logs.run_repeated_lines, logs.LOG_REPEATED_LINES_SQL),
    ("bytes_by_code_day", logs.run_bytes_by_code_day, logs.LOG_BYTES_BY_CODE_DAY_SQL),
    ("top_hosts_by_day", logs.run_top_hosts_by_day, logs.LOG_TOP_HOSTS_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, table_dir, name, job, sql):
    assert_same(job(spark, table_dir).collect(), duck(table_dir).execute(sql).fetchall())


def test_steps_between_pages(spark):
    """Steps cross slices of time, end after half an hour and skip repeats; the lines are made up for the test."""
    visits = [("h", 1799, "/a"), ("h", 1800, "/b"), ("h", 3600, "/b"), ("h", 5400, "/c"), ("h", 7201, "/a"), ("g", 5, "/a"), ("g", 5, "/b"),
              ("g", 6, "/a"), ("g", 7, "/c"), ("g", 2**63 - 1, "/d"), ("g", -(2**63), "/d"), ("g", 8, ""), ("", 9, "/a")]
    lines = spark.createDataFrame(
        [(i, f"{host}\t-\t{time}\tGET\t{url}\t200\t1") for i, (host, time, url) in enumerate(visits)], "line_no long, line string")
    assert sorted(map(tuple, logs.log_page_transitions(lines).collect())) == [
        ("/a", "/b", 2, 2, 2 / 3), ("/a", "/c", 1, 1, 1 / 3), ("/b", "/a", 1, 1, 0.5), ("/b", "/c", 1, 1, 0.5)]


def test_steps_over_stretches_of_time(spark):
    """Steps are found wherever a stretch of time ends, also before 1970 and between repeated or odd rows; all made up."""
    draw = random.Random(5)
    ends = [n * logs.STRETCH_SLICES * logs.SESSION_GAP_SECONDS for n in (-2, -1, 0, 1, 2)]
    visits = [(draw.choice("gh"), draw.choice(ends) + draw.randint(-4000, 4000), draw.choice("abc")) for _ in range(400)]
    rows = [(draw.randint(0, 50), f"{host}\t-\t{time}\tGET\t/{url}\t200\t1", (host, time, url)) for host, time, url in visits]
    rows += rows[:40]
    odd = [(1, None), (None, "h\t-\tsoon\tGET\t/a\t200\t1"), (2, ""), (3, "host\tlogname"), (4, "h\t-\t5")]
    lines = spark.createDataFrame([row[:2] for row in rows] + odd, "line_no long, line string")
    steps, hosts = Counter(), {}
    for host in "gh":
        at = sorted((time, no, url) for no, _, (h, time, url) in rows if h == host)
        for (time, _, url), (next_time, _, next_url) in zip(at, at[1:]):
            if next_time - time <= logs.SESSION_GAP_SECONDS and url != next_url:
                steps["/" + url, "/" + next_url] += 1
                hosts.setdefault(("/" + url, "/" + next_url), set()).add(host)
    found = {(row.from_url, row.to_url): (row.steps, row.hosts) for row in logs.log_page_transitions(lines).collect()}
    assert found == {pair: (n, len(hosts[pair])) for pair, n in steps.items()}
