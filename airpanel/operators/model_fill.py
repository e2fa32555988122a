"""Fills missing AQI by a linear model over the other measures instead of by the city median."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.functions.numeric import nan_to_null
from airpanel.operators.joins import stored_lookup

POLLUTANTS = ["pm25", "pm10", "no2"]


def estimated_aqi(readings: DataFrame, learn_from: Column) -> DataFrame:
    """All readings with ``estimate``, an AQI from every column but their own AQI.

    The model is fitted on the rows for which ``learn_from`` holds and that have an AQI.  Its inputs are the
    city's usual level (that of all cities where unknown) and each pollutant; an absent pollutant is
    estimated from the level by the usual ratio, and flagged, so that the model can lean on the others.
    """
    rows = readings.withColumns({c: nan_to_null(c) for c in ("aqi", *POLLUTANTS)})
    known = rows.where(learn_from & F.col("aqi").isNotNull())
    means = [F.avg(c).alias(f"_mean_{c}") for c in ("aqi", *POLLUTANTS)]
    overall = known.agg(*means).first()
    mean = {c: F.lit(float(overall[f"_mean_{c}"] or 0.0)) for c in ("aqi", *POLLUTANTS)}
    levels = stored_lookup(known.where("city is not null").groupBy("city").agg(F.avg("aqi").alias("_level")))

    def prepared(df: DataFrame) -> DataFrame:
        df = df.join(levels, "city", "left").withColumn("_level", F.coalesce("_level", mean["aqi"]))
        usual = {c: F.col("_level") * F.coalesce(F.try_divide(mean[c], mean["aqi"]), F.lit(0.0)) for c in POLLUTANTS}
        present = {f"_{c}": F.coalesce(c, usual[c]) for c in POLLUTANTS}
        absent = {f"_no_{c}": F.when(F.col(c).isNull(), F.col("_level")).otherwise(0.0) for c in POLLUTANTS}
        return df.withColumns(present | absent)

    inputs = ["_level", *(f"_{c}" for c in POLLUTANTS), *(f"_no_{c}" for c in POLLUTANTS)]
    out = [*readings.columns, "estimate"]
    if known.isEmpty():
        return rows.withColumn("estimate", F.lit(0.0)).select(*out)
    regression = LinearRegression(featuresCol="_inputs", labelCol="aqi", predictionCol="_raw", solver="normal", regParam=1e-6)
    model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="_inputs"), regression]).fit(prepared(known))
    return model.transform(prepared(rows)).withColumn("estimate", F.greatest("_raw", F.lit(0.0))).select(*out)
