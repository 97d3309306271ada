"""Operators for preparing text corpora that language models are trained on.

Each module holds one operator that works on any DataFrame with a text column;
``prepkit.llm.jobs`` applies them to a folder of tables.
"""
