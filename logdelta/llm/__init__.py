"""Operators that prepare text, web pages, vectors and conversations as training data.

Every operator takes DataFrames and returns a DataFrame; ``queries`` has one
function of (session, table folder) per whole-table job.
"""
