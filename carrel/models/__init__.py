"""Models trained on loans, books and reviews.

A model that grows with the data, such as one effect per reviewer, is stored as a set of tables. Each
``train`` function commits them to a ``TableStore``, and each ``score`` function loads its model only from the store.
"""
