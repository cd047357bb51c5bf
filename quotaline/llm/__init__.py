"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own parameters; ``queries`` applies them to the document, label, benchmark
and embedding tables of a data folder.
"""
