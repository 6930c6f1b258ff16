"""Jobs that train models on the feeds: forecasting, imputation and clustering."""
