"""Preparation of text collections for language-model training.

Each module holds one operator, a function from DataFrames to DataFrames with its own
parameters. ``queries`` applies them to the ``documents`` and ``embeddings`` tables of a
folder with production settings.
"""
