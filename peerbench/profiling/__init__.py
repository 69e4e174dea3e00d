"""Source data profiling, run before the model is built.

Unlike the model, profiling treats a null ID or label as a distinct value: it is included in counts,
matches other nulls in joins and is reported as an empty string.
"""
