"""Fit each service's standard tariff by ordinary least squares.

With two predictors, the fit has a closed form in terms of means and covariances. A single
aggregation therefore fits all services, and the normal equations are solved as column expressions.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop

from tripmill.functions.times import seconds_between

STANDARD_TRIP_FILTER = """ratecodeid = 1 AND fare > 0 AND fare <= 500 AND miles > 0 AND miles <= 100
                    AND minutes BETWEEN 1 AND 180"""

# Treat distance and duration as collinear if 1 minus their squared correlation is at most this.
COLLINEARITY_TOLERANCE = 1e-12

_VARIABLES = ("miles", "minutes", "fare")


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Return base fare, mile and minute rates, and RMSE per `taxi_type`; null if the fit isn't unique."""
    train_df = trips.select(
        "taxi_type",
        "ratecodeid",
        col("fare_amount").alias("fare"),
        col("trip_distance").alias("miles"),
        (seconds_between("pickup_datetime", "dropoff_datetime") / 60).alias("minutes"),
    ).filter(STANDARD_TRIP_FILTER)
    pairs = combinations_with_replacement(_VARIABLES, 2)
    moments = train_df.groupBy("taxi_type").agg(
        count("*").alias("trips"),
        F.expr("min(miles) < max(miles) AND min(minutes) < max(minutes)").alias(
            "varied"
        ),
        *(avg(name).alias(f"mean_{name}") for name in _VARIABLES),
        *(covar_pop(a, b).alias(f"{a}_{b}") for a, b in pairs),
    )
    column_exprs = {
        "determinant": "miles_miles * minutes_minutes - miles_minutes * miles_minutes",
        "divisor": f"""CASE WHEN varied AND determinant > {COLLINEARITY_TOLERANCE} * miles_miles
                                            * minutes_minutes THEN determinant END""",
        "per_mile": "(miles_fare * minutes_minutes - minutes_fare * miles_minutes) / divisor",
        "per_minute": "(minutes_fare * miles_miles - miles_fare * miles_minutes) / divisor",
        "base_fare": "mean_fare - per_mile * mean_miles - per_minute * mean_minutes",
        "unexplained": "fare_fare - per_mile * miles_fare - per_minute * minutes_fare",
        "rmse": "sqrt(if(unexplained < 0, 0, unexplained))",
    }
    for name, expr in column_exprs.items():
        moments = moments.withColumn(name, F.expr(expr))
    return moments.select(
        "taxi_type", "trips", "base_fare", "per_mile", "per_minute", "rmse"
    )
