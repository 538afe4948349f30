"""socialmart: warehouse jobs for a social application's data, built on Spark DataFrames.

The package loads activity tables (posts, comments, likes, app events), keeps the
history of every user profile as a type 2 slowly changing dimension, and ranks
users by a weighted engagement score. Transforms take and return DataFrames;
only ``sources`` and ``plans`` touch storage.
"""

__version__ = "0.1.0"
