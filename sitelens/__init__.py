"""sitelens: Spark jobs for crawled web pages and visitor interaction logs.

The library extracts and classifies navigation links from a page corpus,
labels and filters readings by named width ranges, finds range crossings,
swipes and panel open state in event logs (batch and Structured Streaming),
cleans placeholder, text and nested JSON fields, and re-ranks groups with
pinned rows first.  Every operator is a DataFrame -> DataFrame function
built on Spark's public API.
"""

__version__ = "0.1.0"
