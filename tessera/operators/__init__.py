"""DataFrame-to-DataFrame building blocks shared by the jobs."""

from tessera.operators.relational import (
    avg_by,
    collect_by,
    count_by,
    count_rows,
    join_totals_inner,
    join_totals_left,
    pearson,
    share_by,
    sql_over_views,
    top_k,
    top_k_per_group,
)
from tessera.operators.spatial import points_without_zone, spatial_join, zone_index, zone_matches

__all__ = [
    "avg_by", "collect_by", "count_by", "count_rows", "join_totals_inner",
    "join_totals_left", "pearson", "points_without_zone", "share_by", "spatial_join", "sql_over_views",
    "top_k", "top_k_per_group", "zone_index", "zone_matches",
]
