"""Operators that prepare text corpora for language-model training.

Each module holds one operator that works on any DataFrame with a text column;
``queries`` applies them to the tables of a folder. Nothing else in the package
imports this subpackage.
"""
