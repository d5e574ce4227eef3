"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a ``documents`` table (``doc_id``, ``text``
and any further columns): sharding, personal data, toxicity, quality, near
duplicates, licence notices, sequence packing, benchmark contamination,
repeated lines, token counts, spelling variants, subword encoding and the repair
of conversations (over ``conversations``, one row per turn). ``jobs`` applies them to a data folder.
"""
