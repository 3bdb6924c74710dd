"""Operators that prepare a text corpus for training language models.

Each module holds one operator: a function from DataFrame to DataFrame with its
own documented columns. ``queries`` applies them to stored tables. Rows travel
through Spark; Python code sees one Arrow batch of texts at a time.
"""
