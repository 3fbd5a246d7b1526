"""Training-data preparation for language models: ten operators over text, page and vector tables.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to whole tables.
"""
