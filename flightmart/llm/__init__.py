"""Preparing text corpora for language-model training: filtering, deduplication, tokenisation and packing.

Nothing else in the library depends on this package. Unlike the rest, most of it runs NumPy and Arrow code
inside tasks; :mod:`flightmart.llm.workers` sends that code to the executors.
"""
