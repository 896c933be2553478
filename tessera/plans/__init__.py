"""End-to-end jobs, one module per workload. Each job takes DataFrames and
returns a DataFrame; ``run_*`` functions read the tables from a folder of
Parquet tables (``<name>.parquet``) and, where the job stores results, write
them under a given or freshly made output folder."""
