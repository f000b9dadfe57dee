"""Operators that prepare web text for language-model training.

Each module holds one operator with its own general interface; `queries` binds them to the
tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a data folder.
"""
