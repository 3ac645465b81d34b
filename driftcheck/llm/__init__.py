"""Training-data preparation: deduplication, filtering, scoring, tokenizing and search over document tables.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds one
function per job that reads a folder of tables.
"""
