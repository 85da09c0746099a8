"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator, with an interface of its own, and a small job that
applies it to the stored tables of a folder.
"""
