"""Models trained on trips and daily time series.

Training aggregates the rows in Spark, and every prediction is a plain column expression.
"""
