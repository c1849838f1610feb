"""feedlake: social-feed collection as Spark jobs.

Incremental wall crawling from stored responses, change-record decoding,
photo-link extraction and image dataset assembly, written with the DataFrame
and Structured Streaming APIs.  Jobs live in :mod:`feedlake.plans`; the steps
they compose are in :mod:`feedlake.operators`, :mod:`feedlake.sources`,
:mod:`feedlake.sinks` and :mod:`feedlake.streaming`.
"""
