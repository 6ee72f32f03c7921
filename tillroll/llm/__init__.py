"""Preparing text corpora for language-model training, at cluster scale.

Every operator takes DataFrames and returns DataFrames; `queries` applies each
to a folder of corpus tables. Nothing else in the package imports this one.
"""
