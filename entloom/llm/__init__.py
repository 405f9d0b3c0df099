"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

``urls``             allowlist and blocklist rules for hosts and paths
``language``         language identification
``quality``          quality rules that adapt to each language and source
``toxicity``         toxic span detection and document scoring
``secret_scan``      credential detection in text
``repeats``          deduplication of long repeated passages
``similarity``       near-duplicate detection by exact Jaccard similarity
``decontamination``  detection of benchmark items in documents
``mixing``           source mixing to target weights
``sharding``         contiguous shards of equal size
``jobs``             jobs that run each of these on a directory of tables
"""
