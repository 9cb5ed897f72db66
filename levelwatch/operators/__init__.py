"""DataFrame operators: grid building, features, labels, quantiles, metrics, models, reports."""
