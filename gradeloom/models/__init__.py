"""Statistical models of exam results.

Spark aggregates the rows into each model's sufficient statistics. If their size is fixed or measured
to be small, the model is solved on the driver; otherwise it is also solved in Spark.
"""
