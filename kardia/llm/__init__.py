"""Preparation of text corpora for language-model training.

One module per operator, each taking and returning DataFrames; ``jobs`` applies them
to the tables of a data folder.
"""
