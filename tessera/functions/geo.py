"""Web Mercator map tiles (quadkeys) and great-circle distance.

Tiles follow the Bing Maps tile system: latitude is clipped to +-85.05112878,
longitude to +-180, positions become pixels at ``256 * 2**level`` pixels per
side (rounded half up and clipped), tiles are pixels integer-divided by 256,
and the quadkey interleaves tile bits, highest first, one base-4 digit
``x_bit + 2 * y_bit`` per level.

The quadkey is formed without a loop: reading ``bin(tile_x)`` as a base-4
number puts each x bit in its own base-4 digit; adding twice the same reading
of ``tile_y`` gives exactly the digits ``x_bit + 2 * y_bit`` with no carries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LATITUDE = -85.05112878
MAX_LATITUDE = 85.05112878
MIN_LONGITUDE = -180.0
MAX_LONGITUDE = 180.0
EARTH_RADIUS_KM = 6378.2
MAX_LEVEL = 23


def _clip(v: Column, lo, hi) -> Column:
    return F.least(F.greatest(v, F.lit(lo)), F.lit(hi))


def tile_columns(lat: Column, lon: Column, level: int = 15) -> dict[str, Column]:
    """Pixel, tile and quadkey columns for a point at ``level`` (1-23).

    A NULL or NaN coordinate gives NULL in all five columns.
    """
    if not 1 <= level <= MAX_LEVEL:
        raise ValueError(f"level must be between 1 and {MAX_LEVEL}, got {level}")
    lat = lat.cast("double")
    lon = lon.cast("double")
    ok = lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    size = float(256 * 2 ** level)
    x = (_clip(lon, MIN_LONGITUDE, MAX_LONGITUDE) + 180.0) / 360.0
    s = F.sin(_clip(lat, MIN_LATITUDE, MAX_LATITUDE) * math.pi / 180.0)
    y = 0.5 - F.ln((1.0 + s) / (1.0 - s)) / (4.0 * math.pi)
    pixel_x = F.floor(_clip(x * size + 0.5, 0.0, size - 1.0)).cast("bigint")
    pixel_y = F.floor(_clip(y * size + 0.5, 0.0, size - 1.0)).cast("bigint")
    tile_x = F.floor(pixel_x / 256).cast("bigint")
    tile_y = F.floor(pixel_y / 256).cast("bigint")
    return {
        "pixel_x": F.when(ok, pixel_x),
        "pixel_y": F.when(ok, pixel_y),
        "tile_x": F.when(ok, tile_x),
        "tile_y": F.when(ok, tile_y),
        "quadkey": F.when(ok, quadkey_of_tile(tile_x, tile_y, level)),
    }


def quadkey_of_tile(tile_x: Column, tile_y: Column, level: int) -> Column:
    """Quadkey of tile (x, y) at ``level``, with leading zeros kept."""
    x4 = F.conv(F.bin(tile_x), 4, 10).cast("bigint")
    y4 = F.conv(F.bin(tile_y), 4, 10).cast("bigint")
    return F.lpad(F.conv((x4 + 2 * y4).cast("string"), 10, 4), level, "0")


def quadkey(lat: Column, lon: Column, level: int = 15) -> Column:
    """Quadkey of a point at ``level`` (NULL for NULL or NaN coordinates)."""
    return tile_columns(lat, lon, level)["quadkey"]


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in double precision.

    ``h`` is clamped to [0, 1] so rounding never takes a square root of a
    negative number. A NULL coordinate gives NULL.
    """
    p1 = F.radians(lat1.cast("double"))
    p2 = F.radians(lat2.cast("double"))
    dp = p2 - p1
    dl = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # Clipping skips NULLs, so they are passed on here.
    inside = _clip(h, 0.0, 1.0)
    return F.when(h.isNotNull(), 2 * radius_km * F.atan2(F.sqrt(inside), F.sqrt(1 - inside)))
