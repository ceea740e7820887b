"""Text corpus preprocessing for language-model training: filtering, deduplication and encoding.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``. Unless
documented otherwise, they all follow these rules:

* Null text is treated as an empty string, and text is never truncated.
* Every input row produces a result, including duplicates and rows with a null or non-unique
  ``doc_id``.
* Operators read only the columns they name. ``keep`` lists the passthrough columns; on a name
  collision, the output column replaces the passthrough column.
* Empty input produces an empty result with the usual schema.

Two operators take different inputs and document their own rules: :mod:`.conversation_repair` works
on chat turns, and :mod:`.centroid_clustering` on embeddings.

Nothing else in the library imports this package.
"""
