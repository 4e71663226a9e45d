"""End-to-end jobs: recipe-driven feature preparation, training, scoring and reporting."""
