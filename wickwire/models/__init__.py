"""News and price models, trained on the cluster and always evaluated on data later than their training set."""
