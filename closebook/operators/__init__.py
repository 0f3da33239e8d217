"""DataFrame-to-DataFrame transformations.

Operators do not load inputs or persist results; ``plans`` and ``jobs`` handle that.
"""
