"""Transit reliability analytics on Apache Spark.

Turns polled train and bus arrival predictions into vehicle visits, headways
and on-time rates, keeps those statistics current incrementally, and answers
dashboard and operations queries over them. Every job is a DataFrame plan:
column functions live in ``functions``, relational building blocks in
``operators``, readers and writers in ``sources``, end-to-end jobs in ``plans``
and Structured Streaming jobs in ``streaming``.
"""

__version__ = "0.1.0"
