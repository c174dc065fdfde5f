"""Jobs that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
corpus tables, each job a function ``(spark, tables_dir) -> DataFrame``.
"""
