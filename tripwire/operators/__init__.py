"""DataFrame -> DataFrame building blocks: features, rules, models, profiles."""
