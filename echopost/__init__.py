"""Timed re-delivery of JSON records on Spark.

Every valid record is stamped and forwarded immediately, then re-sent with a content key
after a delay measured from the record's event time.
"""

from echopost.policy import Policy
from echopost.sources.kafka import KafkaTopic
from echopost.sources.keyed_lines import KeyedLines
from echopost.sources.topics import Folder, Outlets

__all__ = ["Folder", "KafkaTopic", "KeyedLines", "Outlets", "Policy"]
