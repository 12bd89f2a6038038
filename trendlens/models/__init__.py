"""Models trained on the feeds: age forecasting, age imputation and group clustering."""
