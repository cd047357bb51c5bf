"""quotaline: sales-pipeline analytics on Spark.

Turns four raw CRM exports (sales reps, deal attributes, weekly deal snapshots and
quarterly quota targets) into cleaned tables and reports: bookings, target
attainment, stage velocity, funnel conversion, sales-cycle length, open-book
coverage, probability-weighted forecasts, history analytics and data-quality
checks.  Every report is a composable DataFrame function built from Spark
built-ins; query functions under ``quotaline.plans`` take ``(spark, data_dir)``.
"""

__all__ = ["config"]
