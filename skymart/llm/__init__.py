"""Operators for preparing training text: scoring, de-duplication, filtering and encoding.

Each module holds one operator over a DataFrame of documents (``doc_id``,
``text``); ``queries`` applies them to the tables of a folder.
"""
