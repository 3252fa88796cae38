"""Individual pipeline steps that run in isolation against a data directory.

Use them to inspect intermediate output when debugging a value in a mart. They contain no logic of
their own: each calls the same function as the jobs do.
"""
