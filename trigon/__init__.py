"""Exact triangle analytics and line-dataset jobs on Apache Spark.

The package turns raw link tables and edge-list text into simple undirected
graphs, counts and lists triangles with degree ordering, and runs the
text-dataset jobs (scan, sort, append) that surround a graph job.

Layout:

* ``trigon.sources``    readers and writers with fixed schemas
* ``trigon.functions``  column expressions shared by the operators
* ``trigon.operators``  DataFrame-in, DataFrame-out building blocks
* ``trigon.plans``      jobs over a folder of tables, ready to run
* ``trigon.streaming``  Structured Streaming versions of the jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
