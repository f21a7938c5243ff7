"""Preparation of text corpora for language-model training: one module per operator.

Every operator takes DataFrames and returns DataFrames; ``*_job(spark, source_dir)`` functions read
``documents`` (doc_id, text, ...) and, where needed, ``labels`` or ``benchmark`` from Parquet.
"""
