"""Preparing text corpora for language-model training.

Each module is one operator with its own interface; ``queries`` holds the jobs
that apply them to a folder of corpus tables.
"""
