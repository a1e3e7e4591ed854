"""spendlab: marketing-spend analytics on Spark.

Monthly spend and revenue tables, a polynomial revenue model with a quality
gate and a version registry, and what-if budget scoring, all as Spark jobs.
"""

__version__ = "0.1.0"
