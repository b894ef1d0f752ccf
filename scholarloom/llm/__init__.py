"""Prepare text for language-model training: extraction, filtering, deduplication, decontamination and packing.

Operators take and return DataFrames. A document is a row with a bigint ``doc_id`` and a ``text``; a web page has
``page_id``, ``url`` and ``html``. The jobs in :mod:`scholarloom.llm.jobs` apply the operators to a folder of tables.
"""
