"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``queries.py`` applies
them to the tables ``documents``, ``benchmark``, ``labels`` and ``conversations``
of a folder.
"""
