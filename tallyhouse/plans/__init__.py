"""Report queries, which read the star schema and write only temporary checkpoints.

Each takes a session and a source (a directory of tables or an open ``Star``) and returns a DataFrame.
``sales`` defines what counts as a sale and the base aggregates that the reports build on.
"""
