"""petalflow: classification work on Spark tables and streams.

Validate labelled measurement tables, make exact stratified splits, train
random forests with Spark MLlib, evaluate them as DataFrame aggregations,
keep training runs as tables, and score data in batch, on a stream or
through a remote model with one checked prediction per row.
"""

FEATURES = ("sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm")

__all__ = ["FEATURES"]
