"""Structured Streaming: continuous ingest and continuously updated results.

* ``sources``    - file-based streams of upload bodies or stored documents.
* ``ingest``     - micro-batch ingest into the store (``foreachBatch``).
* ``results``    - running aggregates kept as a result table, and the GPS
                   box matches appended through Spark's exactly-once file sink.

No watermark is used anywhere: late readings (times far behind their arrival)
are stored and counted like any other row.
"""
