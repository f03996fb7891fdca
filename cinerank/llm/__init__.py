"""Preparing text corpora for language-model training: cleaning, de-duplication, packing.

Each module holds one operator with its own general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` of a data folder.
"""
