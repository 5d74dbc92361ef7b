"""personae: customer-profile building on Spark.

The package weights each person's tags with TF-IDF and time decay, summarises
visits from raw click logs, cleans tag maps and exports them as key-ordered
wide-column cells, and keeps exact daily counts of orders, devices and
merchants per identity from a JSON payment-event stream.

Layout:

* ``sources``   readers: warehouse tables, the raw click log, JSON messages,
                wide-column cell tables, message streams.
* ``functions`` column expressions shared by the operators (strict time
                parsing, tag-map rendering, score tests, sentinels).
* ``operators`` DataFrame -> DataFrame transformations, one per data step.
* ``sinks``     idempotent writers: stage tables, dated folders, day
                partitions, sorted cell files.
* ``plans``     whole jobs over a folder of tables, composed from the above.
* ``streaming`` the real-time label job on Structured Streaming.
"""

__all__ = ["session"]
