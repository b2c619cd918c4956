"""Operators for preparing language-model training data.

Each module holds one operator with its own interface; ``queries`` applies
them to the ``documents`` and ``pages`` tables of a data folder. Nothing else
in the library depends on this subpackage.
"""
