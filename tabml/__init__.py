"""tabml: binary-classification experiments on Spark.

Loads typed census data, keeps a current-state person table, splits rows
reproducibly, encodes categorical and numeric features, tunes logistic
regression, decision tree, Naive Bayes and random forest pipelines by
cross-validated grid search, scores held-out rows, computes exact ROC curves
and AUC on the cluster, saves and reloads pipelines, and keeps every run in
plain Parquet result tables that can be filtered and ranked with Spark SQL.
"""

__version__ = "0.1.0"
