"""DataFrame functions for book reviews: submissions, listings, ratings and rating trends.

A review's ``book_id`` is an unvalidated string. ``7`` and ``007`` are treated as different books
unless a function states that it normalizes ids.
"""
