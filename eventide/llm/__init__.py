"""Preparing text for language-model training: each module is one operator over a DataFrame of documents."""
