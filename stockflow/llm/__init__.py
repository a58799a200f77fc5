"""Prepare a text corpus for language-model training: clean, deduplicate, mix, pack and shard.

Operators take documents with an integer ``doc_id`` and a ``text``. Several read their input more
than once, so it must be deterministic, as a stored table is. Nothing else in the library depends
on this package.

All operators tolerate invalid UTF-8. Digests and fingerprints use the raw bytes, everything else
decodes invalid bytes as U+FFFD, and pass-through documents keep their original bytes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
