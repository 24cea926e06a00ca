"""DataFrame-to-DataFrame transformations.

Many operators scan their input more than once, so pass a stored or materialized table to avoid recomputation.
"""
