"""Different plans that must agree."""

import os

from pyspark.sql import functions as F

from tessera.functions.nested import most_frequent
from tessera.operators.relational import collect_by, join_totals_inner, join_totals_left, share_by, top_k_per_group
from tessera.plans import geoposts


def _converted(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    return geoposts.geotag_posts(spark.read.parquet(f"{d}/geo_posts.parquet"), spark.read.parquet(f"{d}/counties.parquet"))


def test_share_equals_two_aggregates_joined(spark, data_root):
    conv = _converted(spark, data_root).cache()
    cond = F.coalesce(F.array_contains("keywords", "coffee"), F.lit(False))
    part = conv.filter(cond).groupBy("CountyID").agg(F.count("*").alias("count"))
    total = conv.groupBy("CountyID").agg(F.count("*").alias("total"))
    inner = {r.CountyID: (r["count"], r.total) for r in join_totals_inner(part, total, "CountyID").collect()}
    left = {r.CountyID: (r["count"], r.total) for r in join_totals_left(total, part, "CountyID").collect()}
    s_in = {r.CountyID: (r["count"], r.total) for r in share_by(conv, "CountyID", cond).collect()}
    s_all = {r.CountyID: (r["count"], r.total) for r in share_by(conv, "CountyID", cond, keep_unmatched=True).collect()}
    assert s_in == inner and s_all == left


def test_top_k_per_group_equals_per_row_most_frequent(spark, data_root):
    conv = _converted(spark, data_root)
    occ = conv.select("CountyID", F.explode("keywords").alias("kw"))
    per = occ.groupBy("CountyID", "kw").agg(F.count("*").alias("n"))
    ranked = top_k_per_group(per, "CountyID", "kw", "n", 3)
    a = {}
    for r in ranked.collect():
        a.setdefault(r.CountyID, []).append((r.kw, r.n))
    lists = collect_by(occ, "CountyID", "kw", "kws").select("CountyID", most_frequent("kws", 3, "kw").alias("top"))
    b = {r.CountyID: [(t.kw, t["count"]) for t in r.top] for r in lists.collect()}
    assert {k: sorted(v, key=lambda t: (-t[1], t[0])) for k, v in a.items()} == b
