"""Operators that turn a web-scale corpus into training data for language models.

- ``warc``, ``derivatives``: web archives, and metadata and text extraction from their responses.
- ``language``, ``licenses``, ``fingerprints``: per-document annotations.
- ``simhash``, ``repeats``: near-duplicate documents and repeated passages.
- ``bpe``, ``packing``, ``sharding``: tokenization, sequence packing and balanced sharding.
- ``search``: exact nearest-neighbour search over embeddings.
- ``queries``: the operators with production settings, as functions of a session and a data folder.

Documents are rows with an integer ``doc_id`` and a ``text``. An operator that adds columns replaces
those of the same name and preserves all others. Invalid UTF-8 bytes are decoded as U+FFFD.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
