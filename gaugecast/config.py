"""Names and fixed settings shared by every job."""

from __future__ import annotations

# The six columns a reading must carry, under their canonical names.
READING_COLUMNS = [
    "fecha",
    "lluvia_mm",
    "temperatura_C",
    "impermeabilidad_pct",
    "caudal_m3s",
    "estacion",
]

# The four measures of a reading.
MEASURES = ["lluvia_mm", "temperatura_C", "impermeabilidad_pct", "caudal_m3s"]

# Header spellings accepted for each canonical column (exact, case-sensitive).
COLUMN_ALIASES = {
    "fecha": ["fecha", "Fecha"],
    "lluvia_mm": ["lluvia_mm", "Lluvia_mm"],
    "temperatura_C": ["temperatura_C", "Temperatura_C"],
    "impermeabilidad_pct": ["impermeabilidad_pct", "Impermeabilidad_pct"],
    "caudal_m3s": ["caudal_m3s", "Caudal_m3s"],
    "estacion": ["estacion", "Estacion", "Estación", "estación"],
}

# The 25 shared model features, in model order.
FEATURES = [
    "lluvia_mm", "temperatura_C", "impermeabilidad_pct",
    "api_4", "api_8", "api_20",
    "rain_ma_4", "rain_ma_8", "rain_ema_8",
    "temp_ma_4", "temp_ma_8",
    "lag_q_1", "lag_q_2", "lag_q_4", "lag_q_8", "lag_q_h",
    "lag_rain_1", "lag_rain_2", "lag_rain_4",
    "rain_x_imp", "api4_x_imp",
    "month_sin", "month_cos", "hour_sin", "hour_cos",
]

# Features copied per station as interaction terms, then the indicator term.
STATION_FEATURES = ["lluvia_mm", "api_4", "lag_q_1"]
INDICATOR = "indicator"
STATION_TERMS = STATION_FEATURES + [INDICATOR]

# Lag features: every one of them must be present for a row to be usable.
LAG_FEATURES = [
    "lag_q_1", "lag_q_2", "lag_q_4", "lag_q_8", "lag_q_h",
    "lag_rain_1", "lag_rain_2", "lag_rain_4",
]

# Penalty grids searched by cross-validation.
RIDGE_ALPHAS = [0.0001, 0.001, 0.01, 0.1, 1.0, 3.0, 10.0, 30.0, 100.0]
STATION_RIDGE_ALPHAS = [0.0001, 0.001, 0.01, 0.1, 1.0, 3.0, 10.0, 30.0]
LASSO_ALPHAS = [0.00005, 0.0001, 0.0005, 0.001, 0.005, 0.01, 0.05, 0.1]

DEFAULT_HORIZON = 3
MAX_HORIZON = 24
HOLDOUT_DAYS = 30
CV_SPLITS = 5
EWMA_SPAN = 8
LASSO_MAX_ITER = 50_000

# Rows per bucket when numbering a series, and rows per chunk when a long
# series is cut for windowed features.  Both bound the work of one task.
SERIES_BUCKET_ROWS = 1 << 17
SERIES_CHUNK_ROWS = 1 << 17
