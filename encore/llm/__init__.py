"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame functions with their own parameters, and the job
that applies it to a folder of tables (``documents``, ``pages``, ``benchmark``, ...).
"""
