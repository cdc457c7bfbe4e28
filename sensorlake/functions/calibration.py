"""Column expressions that turn raw sensor readings into concentrations.

Every function returns a ``Column`` so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficient columns of the calibration table, per model: offset, two readings,
# temperature and relative humidity.
NO2_COEFFS = ("no2_offset", "no2_no2a_coeff", "no2_no2b_coeff", "no2_t_coeff", "no2_rh_coeff")
PM10_COEFFS = ("pm10_offset", "pm10_pm10_coeff", "pm10_pm25_coeff", "pm10_t_coeff", "pm10_rh_coeff")
PM25_COEFFS = ("pm25_offset", "pm25_pm25_coeff", "pm25_pm10_coeff", "pm25_t_coeff", "pm25_rh_coeff")
ALL_COEFFS = NO2_COEFFS + PM10_COEFFS + PM25_COEFFS

# Conversion of a raw electrode ADC count to volts (one least significant bit).
ADC_LSB = 0.0001875

# Particle mass from a count: count * per-cubic-foot factor * sphere volume * density.
PARTICLE_PER_FT3 = 3531.5
PARTICLE_DENSITY = 1.65e12
PARTICLE_RADIUS = {"pm25": 0.44e-6, "pm10": 2.6e-6}


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def linear_model(x, y, temp, humidity, coeffs) -> Column:
    """``offset + c1*x + c2*y + ct*temp + crh*humidity``, summed left to right.

    ``coeffs`` are five columns (or names); a NULL coefficient reads as 0.
    """
    off, c1, c2, ct, crh = (F.coalesce(_c(c), F.lit(0.0)) for c in coeffs)
    return off + c1 * _c(x) + c2 * _c(y) + ct * _c(temp) + crh * _c(humidity)


def no2_model(no2a="no2a", no2b="no2b", temp="temp", humidity="humidity", coeffs=NO2_COEFFS) -> Column:
    return linear_model(no2a, no2b, temp, humidity, coeffs)


def pm10_model(pm10="pm10", pm25="pm25", temp="temp", humidity="humidity", coeffs=PM10_COEFFS) -> Column:
    return linear_model(pm10, pm25, temp, humidity, coeffs)


def pm25_model(pm25="pm25", pm10="pm10", temp="temp", humidity="humidity", coeffs=PM25_COEFFS) -> Column:
    return linear_model(pm25, pm10, temp, humidity, coeffs)


def factory_no2(a="no2a", b="no2b", we_zero="we_zero_total", aux_zero="aux_zero_total",
                sens="we_sens_total", lsb: float = ADC_LSB) -> Column:
    """Electrode difference with the manufacturer's constants.

    ``((a*lsb - we_zero) - (b*lsb - aux_zero)) / sens``; NULL when a constant is
    missing or the sensitivity is 0.
    """
    num = (_c(a) * F.lit(lsb) - _c(we_zero)) - (_c(b) * F.lit(lsb) - _c(aux_zero))
    return F.try_divide(num, F.when(_c(sens) != 0, _c(sens)))


def particle_mass_factor(kind: str) -> float:
    if kind not in PARTICLE_RADIUS:
        raise ValueError(f"unknown particle kind {kind!r}; expected one of {sorted(PARTICLE_RADIUS)}")
    r = PARTICLE_RADIUS[kind]
    return PARTICLE_PER_FT3 * (4.0 / 3.0) * math.pi * r ** 3 * PARTICLE_DENSITY


def particle_mass(count, kind: str) -> Column:
    """Mass concentration from a particle count (``kind`` is pm25 or pm10)."""
    return _c(count) * F.lit(particle_mass_factor(kind))


def dust_curve(ratio) -> Column:
    """Particle count from a LOW-pulse occupancy ratio (percent)."""
    r = _c(ratio)
    return F.lit(1.1) * r * r * r - F.lit(3.8) * r * r + F.lit(520.0) * r + F.lit(0.62)


def round_half_away(c, digits: int = 2) -> Column:
    """Decimal rounding, ties away from zero."""
    return F.round(_c(c), digits)


def nan_to_null(c) -> Column:
    c = _c(c)
    return F.when(~F.isnan(c), c)
