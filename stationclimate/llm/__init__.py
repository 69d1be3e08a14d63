"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, pages or
conversations; ``queries`` applies each of them to the tables of a data folder.
"""
