"""relayform: keyed-message conversion (XML, JSON, queue envelopes) on Spark.

Conversions are DataFrame operators over message frames, so the same job
runs on stored topic tables and on Structured Streaming.
"""

__version__ = "0.1.0"
