"""The delay model: category numbering, one-hot features, a decision tree
chosen by cross-validation, and scoring. Built on Spark MLlib estimators."""
