"""Query plans: each job as a function of ``(spark, base)`` returning a DataFrame."""
