"""Operators that prepare text corpora and embeddings for training language models.

Each operator reads only its documented input columns, usually ``doc_id`` and ``text``, and ignores
all others regardless of name. It returns a narrow DataFrame of results for joining or filtering.
Multi-step operators run eagerly and leave only their final result under
``spark.checkpoint.dir``. Nothing else in the library depends on this package.
"""

from lakeward.session import register_module_by_value

register_module_by_value(__name__)
