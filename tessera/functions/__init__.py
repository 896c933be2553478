"""Column-to-Column functions. All are built from native Spark expressions, so
they stay inside whole-stage code generation and never leave the JVM."""

from tessera.functions.text import (
    field,
    keywords,
    to_int,
    to_long,
    trim_line,
    trim_ws,
)
from tessera.functions.time import epoch_day, epoch_ms_day, millis_to_timestamp, parse_date, parse_date_bound
from tessera.functions.numeric import all_of, any_of, divisible_by, ratio
from tessera.functions.nested import hashtag_texts, most_frequent, prune_struct
from tessera.functions.geometry import make_point

__all__ = [
    "all_of", "any_of", "divisible_by", "epoch_day", "epoch_ms_day", "field", "hashtag_texts", "keywords",
    "make_point", "millis_to_timestamp", "most_frequent", "parse_date", "parse_date_bound",
    "prune_struct", "ratio", "to_int", "to_long", "trim_line", "trim_ws",
]
