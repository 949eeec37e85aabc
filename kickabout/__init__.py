"""Spark jobs for a match-booking service, its social network and its shop.

``functions`` contains column expressions and ``operators`` contains DataFrame transformations.
``sources`` defines, reads and writes tables. ``plans``, ``models`` and ``streaming`` compose these
into batch jobs, ML models and streaming jobs.
"""

__version__ = "0.1.0"
