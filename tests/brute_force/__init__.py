"""Reference implementations that compute each query's expected result in plain Python, without the library.

Each function is named after its query, takes the tables as lists of rows, and yields result rows.
"""
