"""panelrisk: firm-year financial panels, risk labels, statistics and models on Spark.

The library turns raw statement exports (one row per stored sheet cell) into a
clean firm-year panel, derives financial ratios and a next-year low-return
label, profiles and tests the features, prepares train/test model inputs with
parameters fitted on training years only, tunes MLlib classifiers and evaluates
them against a rule-based Altman Z-score proxy.

Every operator is a function from DataFrames to DataFrames, or a pyspark.ml
stage where something is fitted, so plans stay lazy and Catalyst sees them whole.
"""

__version__ = "0.1.0"
