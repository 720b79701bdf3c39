"""Real-vs-synthetic detectors implemented as `spark.ml` estimators and models, for use in any `Pipeline`."""
