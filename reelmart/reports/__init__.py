"""Reports on the overall market, individual movies, and their directors and actors.

The ``chart`` argument is the current daily chart from :mod:`reelmart.models.current`, with one row
per day and movie. A window partitioned by movie therefore holds at most one row per calendar day,
regardless of how often that movie was reloaded.
"""
