"""tidemark: event-time clickstream and text analytics on Apache Spark.

The library turns raw clickstream events, delivered CSV feeds, keyed integer
pairs and free-text lines into windowed counts, rankings, running aggregates,
watermark audits and word statistics.  Every job is a DataFrame plan that
Catalyst optimises; order-dependent work (running sums, watermarks, every-n-th
row firing) uses a bucketed prefix scan so that no key and no global order is
funnelled into a single task.

Sub-packages:

* ``sources``    - fixed-schema readers for the input tables and CSV feeds.
* ``functions``  - column expressions: time alignment, tokenising, formatting.
* ``operators``  - reusable DataFrame operators (scan, windows, ranking, ...).
* ``plans``      - end-to-end jobs, each a function ``(spark, tables_dir)``.
* ``streaming``  - Structured Streaming forms of the jobs with checkpoints.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
