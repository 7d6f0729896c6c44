"""payrisk: payment-risk analytics on Spark.

Loads raw mobile-money payments, derives balance-reconciliation features,
scores each payment with transparent rules, publishes a star schema guarded by
data checks, and evaluates the scoring against fraud labels. Every step is a
``DataFrame -> DataFrame`` function; ``payrisk.plans`` strings them into jobs.
"""

__version__ = "0.1.0"
