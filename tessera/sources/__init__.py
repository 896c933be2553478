"""Readers and writers. Everything is a Spark file source or sink; the
Shapefile codec is a Python data source whose partitions decode on executors."""

from tessera.sources.files import (
    int_range,
    load_table,
    read_by_extension,
    read_csv,
    read_json,
    read_lines,
    read_parquet,
    read_points,
    read_tsv,
    write_csv,
    write_json,
    write_lines,
    write_parquet,
)

__all__ = [
    "int_range", "load_table", "read_by_extension", "read_csv", "read_json", "read_lines", "read_parquet",
    "read_points", "read_tsv", "write_csv", "write_json", "write_lines", "write_parquet",
]
