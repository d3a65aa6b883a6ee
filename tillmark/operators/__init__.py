"""Analyses that take DataFrames and return DataFrames.

``transactions`` always means cleaned invoice lines and ``customers`` one row of features per
customer. Customer-level operators often scan their input two or three times, so pass a saved
table or the result of :func:`tillmark.runtime.materialize` rather than a long lazy plan.
"""
