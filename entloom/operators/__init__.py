"""DataFrame-to-DataFrame transformations.

Catalog:          ``crawl``, ``documents``, ``catalog``, ``quality``, ``revisions``, ``analytics``, ``learning``
Service:          ``requests``, ``registry``, ``routing``, ``inference``, ``history``, ``telemetry``
Derived outputs:  ``entities``, ``network``, ``tagger``, ``monitoring``
General purpose:  ``ordering``, ``pairs``, ``graphs``, ``neighbours``

Most operators are lazy. Those that iterate, assign row numbers or choose a strategy based on input size
trigger Spark jobs when called.
"""
