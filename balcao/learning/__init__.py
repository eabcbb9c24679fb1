"""K-nearest-neighbours (k-NN) classification.

Functions in this package share one schema for labelled examples: a unique bigint ``id``, ``features`` as a
fixed-length array of finite doubles, and a non-null ``label`` of any orderable type. Features are never scaled.
"""
