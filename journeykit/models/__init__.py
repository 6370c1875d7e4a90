"""Purchase-propensity models: splits, scaling, MLlib classifiers and their evaluation."""
