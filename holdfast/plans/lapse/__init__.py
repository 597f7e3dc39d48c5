"""Life policy retention pipelines that build lapse labels, features, models and campaign lists from monthly extracts."""
