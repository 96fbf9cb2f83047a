"""DataFrame operators: delivery log handling, series cleaning, forecasting,
regression, evaluation and reporting."""
