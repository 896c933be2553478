import datetime as dt

from tessera.plans.log_table import LogTable

HEADER = "host\tlogname\ttime\tmethod\turl\tresponse\tbytes"


def test_a_file_delivered_again_replaces_its_rows(spark, tmp_dir):
    """The log lines are made up for the test."""
    def lines(files):
        rows = [(first + i, name, line) for name, (first, texts) in files.items() for i, line in enumerate(texts)]
        return spark.createDataFrame(rows, "line_no long, file_name string, line string")

    day, next_day = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    a = [HEADER, "h\t-\t1740787200\tGET\t/\"x\t200\t5\r", "h\t-\t1740787200\tGET\t/\"x\t200\t5\r", "h\t-\t1740873600\tGET\t/\t404\t-\textra"]
    bad = ["", None, "h\t-\t1740787200\tGET\t/\t2OO\t5", "h\t-\t1740787200\tGET\t/\t200", "h\t-\t99999999999999\tGET\t/\t200\t5"]
    table = LogTable(spark, tmp_dir + "/logs")
    assert table.records().count() == table.quarantined().count() == 0
    table.load(lines({"b": (10, bad)}))
    assert table.records().count() == 0
    table.load(lines({"a": (0, [*a, *bad]), None: (20, a[:2]), "c": (30, a)}))
    assert table.quarantined().count() == 10
    table.load(lines({"a": (0, a), "c": (30, a[:1])}))
    table.load(lines({"a": (0, a)}))
    assert sorted(map(tuple, table.records().collect())) == [
        (1, "a", day, "h", "-", 1740787200, "GET", "/\"x", 200, 5), (2, "a", day, "h", "-", 1740787200, "GET", "/\"x", 200, 5),
        (3, "a", next_day, "h", "-", 1740873600, "GET", "/", 404, None), (21, None, day, "h", "-", 1740787200, "GET", "/\"x", 200, 5)]
    assert sorted(map(tuple, table.quarantined().collect())) == [(10 + i, "b", line) for i, line in enumerate(bad)]
