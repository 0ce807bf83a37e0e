"""Preparing text, chats and embeddings for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies each of them
with its production settings to the tables of one folder.
"""
