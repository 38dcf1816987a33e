"""Spark jobs that turn captured film and TV pages into people, credits, a catalog and labelled reviews.

``screenlens.plans`` contains the runnable jobs. The other packages provide the DataFrame transformations they use.
"""
