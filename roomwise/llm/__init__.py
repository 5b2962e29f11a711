"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to the corpus tables
with production parameters, and ``corpus_pipeline`` at the top of the repository chains them.
``words`` and ``pieces`` are the helpers they share: whole Arrow batches of text are cut and
hashed with numpy, so that no task handles words one by one.
"""
