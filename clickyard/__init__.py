"""clickyard: Spark jobs for an online shop's clickstream.

The library turns the raw messages of the shop's ``events`` topic into
parsed events, redacted and enriched events, an event archive, cart-velocity
fraud alerts and first-touch marketing attribution, plus the data-quality,
dimension-history and reporting jobs that a data team runs around them.

Every job is a plain ``DataFrame -> DataFrame`` function (``operators``),
composed into named jobs (``plans``) that read the shop's tables from a
folder.  Streaming forms with checkpointed keyed state live in ``streaming``.
"""

__version__ = "0.1.0"
