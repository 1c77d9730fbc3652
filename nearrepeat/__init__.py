"""Space-time pattern mining of geolocated incidents on Apache Spark.

The core job finds every group of incidents that are pairwise within a
distance R and a time T of one another (all cliques of the "near" graph),
and the surrounding modules summarise, slice, read and write those groups.
Every function takes and returns Spark DataFrames; nothing is collected to
the driver.
"""

__all__ = ["EARTH_RADIUS_KM"]

from nearrepeat.functions.geo import EARTH_RADIUS_KM
