"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """The shortest way over a sphere between two points given in degrees.

    Both points are taken as they are, so the date line and the poles need no care.
    """
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(latitude_a, latitude_b) + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * half(longitude_a, longitude_b)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """The three coordinates of a point given in degrees on a sphere of radius 1."""
    across = F.cos(F.radians(latitude))
    return [across * F.cos(F.radians(longitude)), across * F.sin(F.radians(longitude)), F.sin(F.radians(latitude))]


def is_on_globe(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90, 90) & longitude.between(-180, 180)
