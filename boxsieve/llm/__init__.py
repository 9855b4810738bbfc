"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, an operator takes *documents*: a DataFrame with an integer ``doc_id``
and a string ``text``. All operators follow the same conventions:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored, regardless of their names. Operators that filter or rewrite documents
  pass them through unchanged, and operators that add columns overwrite any with the same name.
* Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor only reruns
  its in-flight tasks. Results do not depend on how the input is partitioned.

Nothing else in the library imports this package.
"""
