"""Preparing text corpora for language-model training: filtering, de-duplication, mixing, output.

Each module holds one operator (DataFrame in, DataFrame out) and a job
``(spark, data_dir) -> DataFrame`` that applies it to the tables in a folder.
"""
