"""cartwise: retail purchase logs to product recommendations, as Spark jobs.

The package turns a raw purchase log into clean lines, customer-product
interactions and a stratified hold-out split, fits three recommenders
(popularity, TF-IDF content similarity and truncated SVD), measures them by
recall against sampled negatives, serves recommendation requests, and encodes
labelled purchases as one-hot feature vectors.

Every operator is a function from DataFrames to DataFrames; whole jobs that
read tables from a folder live in :mod:`cartwise.plans`.
"""

__version__ = "0.1.0"
