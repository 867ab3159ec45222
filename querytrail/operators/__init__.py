"""DataFrame transformations used to build the jobs.

To handle data skew, none of them sends all rows for a key to a single task: each either aggregates before the shuffle,
splits a key's rows into buckets, or keeps the skewed side of a join where adaptive query execution can split it.
"""
