"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The ``yyyyMMdd`` integer of a date."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def calendar_attributes(df: DataFrame, date_col: str = "fecha_date") -> DataFrame:
    """Key, year, quarter, month and its short name, ISO week, weekday (0 = Sunday)
    and its short name, day of month and weekend flag."""
    d = F.col(date_col)
    weekday = F.dayofweek(d) - F.lit(1)
    return df.select(
        date_key(d).alias("fecha_sk"),
        d.alias("fecha_date"),
        F.year(d).alias("anio"),
        F.quarter(d).alias("trimestre"),
        F.month(d).alias("mes"),
        F.date_format(d, "MMM").alias("mes_nombre"),
        F.weekofyear(d).alias("semana"),
        weekday.cast("int").alias("dia_semana"),
        F.date_format(d, "EEE").alias("dia_nombre"),
        F.dayofmonth(d).alias("dia"),
        weekday.isin(0, 6).alias("es_fin_de_semana"),
    )
