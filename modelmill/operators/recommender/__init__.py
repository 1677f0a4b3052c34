"""A matrix factorization recommender: training, top-k recommendation and ranking evaluation.

Rating tables in this package have ``user_id``, ``movie_id`` and ``rating``, with one row per user-movie pair.
"""
