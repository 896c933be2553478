"""tessera: Spark-native batch and streaming analytics for web access logs,
nested social posts, geotagged keyword posts and bird sightings.

The package is organised by layer:

* ``tessera.functions``  Column-to-Column helpers (parsing, time, geometry).
* ``tessera.sources``    readers and writers, including a Shapefile data source.
* ``tessera.operators``  DataFrame-to-DataFrame building blocks (top-k, shares,
                         correlation, the grid spatial join).
* ``tessera.plans``      end-to-end jobs per workload.
* ``tessera.streaming``  Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
