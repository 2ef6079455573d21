"""DataFrame transformations, plus statistics and models fitted on DataFrames.

Operators are independent of storage paths. They expect missing values to be null rather than NaN,
as in tables loaded by ``epitherm.sources``. Pass other DataFrames through ``nan_to_null`` first.
"""
