"""DataFrame -> DataFrame steps of the pipeline and of the analytics.

Each operator is a plain function over DataFrames that works the same on
batch and streaming input unless its docstring says otherwise.
"""
