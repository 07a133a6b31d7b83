"""Individual steps of the two studies, exposed as standalone jobs.

Each job applies one operator to a full table, like a notebook cell, and writes no output unless documented otherwise.
"""
