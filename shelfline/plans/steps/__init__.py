"""Individual job steps that can be run standalone.

Each step applies one operator to a full table in a data directory. Use them to inspect
intermediate results when debugging a job, or as usage examples for the operators.
"""
