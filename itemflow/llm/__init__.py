"""Text corpus preprocessing for language model training.

* Filtering: ``toxicity``, ``language``, ``decontamination``.
* Deduplication: ``exact_duplicates``, ``near_duplicates``.
* Tokens: ``prefix_counts``, ``token_store``, ``packing``.
* Storage: ``sharding``, ``fixity``.

A document is a row with ``doc_id`` and ``text`` columns. Every operator processes the full text and
treats null text as empty. Nothing outside this package depends on it.
"""
