"""Text corpus preparation for language model training.

``warc``           read and write Zstandard-compressed web archives
``main_text``      main content extraction from web pages
``licenses``       license notice detection and diffs against the official text
``quality_rules``  repetition rules and a calibrated n-gram classifier
``site_quality``   a document classifier combined with site-level signals
``line_dedup``     remove line spans that occurred earlier in the corpus
``jaccard``        exact similarity join on word n-grams
``fingerprints``   mergeable sketches for similarity and containment
``mixing``         mix sources to target weights, in shuffled shards
``pieces``         SentencePiece encoding and decoding
``prefix_trie``    shared conversation prefixes
``simhash``        near-duplicate detection with 64-bit fingerprints
``clustering``     centroid clustering of embeddings

``queries`` applies each of them to a folder of tables. Throughout, a *word* is a run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
