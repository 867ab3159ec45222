"""Reports on the history table. Each takes DataFrames and returns a DataFrame, so it works on any subset of the table.

Input is not cleaned: duplicate rows are counted unless a report says otherwise,
strings are compared exactly, and day, hour and week boundaries are in UTC.
"""
