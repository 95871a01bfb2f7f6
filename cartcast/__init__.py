"""cartcast: purchase-propensity analytics over e-commerce action logs, on Spark.

From monthly exports of user-item actions and a user profile table, cartcast
builds point-in-time features per user, labels users by whether they go on to
buy in the target category, trains a class-weighted boosted-tree model with
MLlib, selects the likeliest buyers and backtests that selection with the F11
score.  Every step is a DataFrame plan that Spark distributes.
"""

__version__ = "0.1.0"
