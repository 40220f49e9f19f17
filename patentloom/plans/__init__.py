"""Analytical queries over the warehouse.

Every query is a function of a session and a ``location``, which is a stored warehouse or a source folder. For a
source folder, cleaning becomes part of the query plan, and only the required columns are read.
"""
