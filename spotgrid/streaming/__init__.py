"""Structured Streaming jobs over the message topics.

Sources are either Kafka (``kafka_message_stream``) or a folder of message
files (``message_stream``) with the columns of ``topic_messages``.  Every
query keeps its read position and its output commit in one checkpoint folder,
so a stopped query restarts where it left off without losing or repeating
messages.
"""
