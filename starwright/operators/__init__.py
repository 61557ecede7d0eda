"""Schema-agnostic DataFrame operators for data quality checks, statistics, data repair and modelling."""
