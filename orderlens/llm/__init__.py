"""Preparation of text, pages, chats and vectors as training data for language models.

Nothing else in the package imports this subpackage.
"""
